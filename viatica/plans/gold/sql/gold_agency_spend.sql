SELECT agency, count(*) AS trips, sum(valor_total)::DECIMAL(20, 2) AS total_spend,
       sum(valor_total)::DOUBLE / count(*) AS mean_spend,
       coalesce(sum(duracao_dias), 0)::BIGINT AS total_days,
       count(*) FILTER (viagem_urgente = 'SIM') AS urgent_trips,
       sum(valor_total)::DOUBLE / nullif((SELECT sum(valor_total) FROM trips), 0) AS spend_share,
       (rank() OVER (ORDER BY sum(valor_total) DESC))::INTEGER AS spend_rank
FROM trips
GROUP BY 1
