SELECT table_name, id_viagem, count(*) AS held_rows, revision_id IS NOT NULL AS released, revision_id
FROM judged_rows LEFT JOIN (SELECT * FROM last_revisions WHERE NOT withdrawn) USING (id_viagem)
WHERE stage = 3
GROUP BY ALL
