SELECT destination, count(*) AS trips, sum(valor_total)::DOUBLE / count(*) AS mean_trip_cost,
       avg(duracao_dias) AS mean_days, sum(valor_total::DOUBLE / named) AS allocated_spend
FROM (SELECT *, count(*) OVER (PARTITION BY id_viagem) AS named FROM trip_destinations)
JOIN trips USING (id_viagem)
GROUP BY 1
