SELECT replace(table_name, 'raw_', 'silver_') AS table_name, count(*) AS raw_rows,
       count(*) FILTER (stage IS NULL) AS accepted,
       count(*) FILTER (stage = 1) AS failed_row_rules,
       count(*) FILTER (stage = 2) AS failed_key,
       count(*) FILTER (stage = 3) AS failed_foreign_key,
       coalesce(sum(amount) FILTER (stage IS NULL), 0)::DECIMAL(20, 2) AS control_total
FROM judged_rows
GROUP BY 1
