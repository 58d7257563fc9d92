WITH purchases AS (
    SELECT id_viagem, issued_at, valor_passagem,
           issued_at > lag(issued_at) OVER (PARTITION BY id_viagem ORDER BY issued_at) + INTERVAL 30 MINUTES
           AS after_pause
    FROM checked_tickets
    WHERE broken = '' AND issued_at IS NOT NULL
)
SELECT id_viagem, min(issued_at) AS first_issue, max(issued_at) AS last_issue, count(*) AS tickets,
       coalesce(sum(valor_passagem), 0)::DECIMAL(20, 2) AS total_fare
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id_viagem ORDER BY issued_at) AS pauses
    FROM purchases
)
GROUP BY id_viagem, pauses
