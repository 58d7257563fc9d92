SELECT table_name, column_name, value AS raw_text, count(*) AS frequency, amount AS typed_value
FROM raw_cells JOIN readings ON text = trim(value, ' ')
WHERE column_name LIKE 'valor%' OR column_name IN ('taxa_servico', 'numero_diarias')
GROUP BY ALL
