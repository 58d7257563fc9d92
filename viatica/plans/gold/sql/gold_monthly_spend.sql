WITH active AS (
    SELECT agency, date_trunc('month', data_inicio)::DATE AS start_month, count(*) AS n, sum(valor_total) AS total
    FROM trips
    WHERE data_inicio IS NOT NULL
    GROUP BY 1, 2
),
calendar AS (
    SELECT agency, unnest(generate_series(min(start_month), max(start_month), INTERVAL 1 MONTH))::DATE
           AS start_month
    FROM active
    GROUP BY 1
)
SELECT agency, start_month, coalesce(n, 0) AS trips, coalesce(total, 0)::DECIMAL(20, 2) AS spend,
       (sum(total) OVER by_month)::DECIMAL(20, 2) AS running_spend,
       (coalesce(total, 0) - lag(coalesce(total, 0)) OVER by_month)::DECIMAL(20, 2) AS spend_change
FROM calendar LEFT JOIN active USING (agency, start_month)
WINDOW by_month AS (PARTITION BY agency ORDER BY start_month)
