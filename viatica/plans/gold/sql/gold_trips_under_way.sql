SELECT agency, data_inicio + elapsed::INTEGER AS travel_day, count(*) AS trips,
       count(*) FILTER (elapsed = 0) AS departures,
       count(*) FILTER (elapsed = duracao_dias - 1) AS arrivals,
       fsum(valor_total::DOUBLE / duracao_dias) AS accrued_spend
FROM (
    SELECT agency, data_inicio, duracao_dias, valor_total, unnest(range(duracao_dias)) AS elapsed
    FROM trips
    WHERE duracao_dias >= 1
)
GROUP BY 1, 2
