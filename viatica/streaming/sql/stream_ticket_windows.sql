SELECT data_emissao + to_hours((hour(issued_at) // 6 - steps_back) * 6) AS window_start, meio_transporte,
       count(*) AS tickets, coalesce(sum(valor_passagem), 0)::DECIMAL(20, 2) AS total_fare,
       max(valor_passagem) AS max_fare
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM checked_tickets)
WHERE broken = '' AND issued_at IS NOT NULL
GROUP BY 1, 2
