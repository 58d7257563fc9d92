SELECT table_name, column_name,
       count(*) FILTER (value IS NULL) AS already_null,
       count(*) FILTER (value IS NOT NULL AND cleaned IS NULL) AS made_null,
       count(*) FILTER (cleaned <> value) AS trimmed,
       count(*) FILTER (cleaned = value) AS unchanged
FROM (SELECT *, nullif(trim(value, ' '), '') AS cleaned FROM raw_cells)
GROUP BY 1, 2
