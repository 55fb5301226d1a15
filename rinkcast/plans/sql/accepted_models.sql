-- The saved models whose path names a lookback and a family.
SELECT *, regexp_extract(model_path, pattern, 1)::INTEGER AS lookback,
    regexp_extract(model_path, pattern, 2) AS family
FROM (SELECT *, 'models/([123])_year/(neural_nets|random_forests)' AS pattern FROM saved_models)
WHERE regexp_matches(model_path, pattern)
