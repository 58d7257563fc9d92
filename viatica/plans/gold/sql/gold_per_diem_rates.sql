SELECT agency, cargo, count(*) AS trips, sum(allowances)::DECIMAL(20, 2) AS per_diems,
       sum(valor_diarias)::DECIMAL(20, 2) AS per_diem_spend,
       sum(valor_diarias)::DOUBLE / sum(allowances) AS mean_rate,
       max(valor_diarias::DOUBLE / allowances) AS max_rate
FROM trips JOIN (SELECT id_viagem, sum(numero_diarias) AS allowances FROM legs GROUP BY 1) USING (id_viagem)
WHERE allowances > 0 AND valor_diarias > 0
GROUP BY 1, 2
