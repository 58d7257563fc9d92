SELECT table_name, column_name, value AS raw_text, count(*) AS frequency, whole AS typed_value
FROM raw_cells JOIN readings ON text = trim(value, ' ')
WHERE column_name = 'sequencia_trecho'
GROUP BY ALL
