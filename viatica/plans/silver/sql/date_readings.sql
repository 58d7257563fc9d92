SELECT table_name, column_name, value AS raw_text, count(*) AS frequency, day AS typed_value
FROM raw_cells JOIN readings ON text = trim(value, ' ')
WHERE column_name LIKE '%data%'
GROUP BY ALL
