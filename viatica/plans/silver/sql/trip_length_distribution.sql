SELECT duracao_dias, count(*) AS trips, sum(valor_total)::DECIMAL(20, 2) AS total_spend,
       CASE WHEN duracao_dias > 0 THEN sum(valor_total)::DOUBLE / sum(duracao_dias) END AS spend_per_day
FROM trips
GROUP BY 1
