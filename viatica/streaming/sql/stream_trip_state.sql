SELECT id_viagem, revisions, first_revised_at, revision_id, revised_at, withdrawn,
       if(withdrawn, NULL, situacao) AS situacao, if(withdrawn, NULL, valor_total) AS valor_total
FROM last_revisions
JOIN (SELECT id_viagem, count(*) AS revisions, min(revised_at) AS first_revised_at FROM revisions GROUP BY 1)
USING (id_viagem)
