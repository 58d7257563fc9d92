SELECT id_viagem, sequencia_trecho, count(*) AS row_count, count(DISTINCT raw_values) AS variants
FROM checked_legs
WHERE id_viagem IS NOT NULL AND sequencia_trecho IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
