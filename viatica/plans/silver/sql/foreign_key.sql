SELECT table_name, id_viagem, count(*) AS orphan_rows
FROM judged_rows ANTI JOIN judged_trips USING (id_viagem)
WHERE id_viagem IS NOT NULL
GROUP BY 1, 2
