SELECT id_viagem, count(*) AS row_count, count(DISTINCT raw_values) AS variants,
       CASE WHEN id_viagem IS NULL THEN 'missing' WHEN variants = 1 THEN 'copies' ELSE 'conflict' END AS problem
FROM judged_trips
GROUP BY id_viagem
HAVING id_viagem IS NULL OR count(*) > 1
