-- The non-blank lines of all ranking lists, trimmed and unquoted.
SELECT draft_id, list_kind, line_no,
    if(line LIKE '"%"', replace(line[2:-2], '""', '"'), line) AS entry
FROM (SELECT *, trim(raw_line, ' ') AS line FROM ranked_list_lines)
WHERE line <> ''
