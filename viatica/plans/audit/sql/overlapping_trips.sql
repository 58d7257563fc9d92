WITH absences AS (SELECT * FROM trips WHERE situacao = 'Realizada' AND duracao_dias >= 1)
SELECT a.id_viagem AS first_id, b.id_viagem AS second_id, traveller,
       greatest(a.data_inicio, b.data_inicio) AS overlap_start,
       (least(a.data_fim, b.data_fim) - overlap_start + 1)::INTEGER AS shared_days,
       coalesce(a.valor_diarias > 0 AND b.valor_diarias > 0, false) AS both_claim
FROM absences a JOIN absences b USING (traveller)
WHERE a.id_viagem < b.id_viagem AND shared_days >= 1
