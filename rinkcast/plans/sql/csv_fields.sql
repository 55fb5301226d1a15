-- The fields of every well-quoted line of both providers' downloads.
SELECT provider, file_name, line_no,
    list_transform(
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM (
    SELECT 'stats' AS provider, * FROM situation_csv_lines
    UNION ALL SELECT 'box', * FROM box_csv_lines
)
WHERE raw_line <> '' AND regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+')
