WITH laid_out AS (
    SELECT id_viagem, agency, valor_total,
           (sum(valor_total) OVER (ORDER BY id_viagem))::DECIMAL(20, 2) AS running_total
    FROM trips
    WHERE valor_total > 0
),
points AS (SELECT unnest(generate_series(25000, floor(max(running_total))::BIGINT, 50000)) AS point FROM laid_out)
SELECT id_viagem, agency, valor_total, running_total, count(*) AS hits
FROM laid_out JOIN points ON point > running_total - valor_total AND point <= running_total
GROUP BY ALL
