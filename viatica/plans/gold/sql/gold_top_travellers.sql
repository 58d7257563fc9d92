SELECT agency,
       (row_number() OVER (PARTITION BY agency ORDER BY sum(valor_total) DESC, traveller))::INTEGER AS position,
       traveller, count(*) AS trips, sum(valor_total)::DECIMAL(20, 2) AS total_spend,
       coalesce(sum(duracao_dias), 0)::BIGINT AS total_days
FROM trips
WHERE traveller IS NOT NULL
GROUP BY agency, traveller
QUALIFY position <= 10
