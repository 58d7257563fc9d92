SELECT table_name, id_viagem, stage,
       CASE WHEN stage = 1 THEN broken
            WHEN stage = 3 THEN 'foreign_key'
            WHEN table_name = 'raw_viagem' THEN 'primary_key'
            ELSE 'unique_key'
       END AS reasons,
       raw_values
FROM judged_rows
WHERE stage IS NOT NULL
