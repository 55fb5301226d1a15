-- Former team codes and today's.
SELECT * FROM (VALUES
    ('ANH', 'ANA'), ('ARI', 'UTA'), ('ATL', 'WPG'), ('CLS', 'CBJ'), ('L.A', 'LAK'), ('LA', 'LAK'),
    ('MON', 'MTL'), ('N.J', 'NJD'), ('NJ', 'NJD'), ('S.J', 'SJS'), ('SJ', 'SJS'), ('T.B', 'TBL'),
    ('TB', 'TBL'), ('WAS', 'WSH')
) AS aliases(former, today)
