SELECT agency,
       coalesce(sum(valor_diarias), 0)::DECIMAL(20, 2) AS per_diems,
       coalesce(sum(valor_passagens), 0)::DECIMAL(20, 2) AS fares,
       coalesce(sum(valor_outros_gastos), 0)::DECIMAL(20, 2) AS other_costs,
       coalesce(sum(valor_devolucao), 0)::DECIMAL(20, 2) AS refunds,
       (per_diems + fares + other_costs - refunds)::DECIMAL(20, 2) AS total_spend,
       count(*) FILTER (valor_total < 0) AS negative_trips
FROM trips
GROUP BY 1
