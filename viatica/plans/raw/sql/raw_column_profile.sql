WITH commonest AS (
    SELECT table_name, column_name, value AS top_value, count(*) AS top_count
    FROM raw_cells
    WHERE trim(value, ' ') <> ''
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) FILTER (trim(value, ' ') <> '') AS distinct_count,
       (max(length(value)) FILTER (trim(value, ' ') <> ''))::INTEGER AS max_length,
       any_value(top_value) AS top_value,
       coalesce(any_value(top_count), 0) AS top_count
FROM raw_cells LEFT JOIN commonest USING (table_name, column_name)
GROUP BY 1, 2
