WITH sums AS (
    SELECT agency, sum(valor_total) AS spend FROM trips
    WHERE traveller IS NOT NULL
    GROUP BY agency, traveller
    HAVING spend > 0
),
ranked AS (
    SELECT *, row_number() OVER largest_first AS place, sum(spend) OVER largest_first AS so_far,
           count(*) OVER (PARTITION BY agency) AS n, sum(spend) OVER (PARTITION BY agency) AS total
    FROM sums
    WINDOW largest_first AS (PARTITION BY agency ORDER BY spend DESC ROWS UNBOUNDED PRECEDING)
),
pairs AS (SELECT agency, sum(abs(a.spend - b.spend)) AS gaps FROM sums a JOIN sums b USING (agency) GROUP BY 1)
SELECT agency, n AS travellers, total::DECIMAL(20, 2) AS total_spend,
       (sum(spend) FILTER (place <= ceil(n / 10)))::DOUBLE / total AS top_tenth_share,
       min(place) FILTER (2 * so_far >= total) AS travellers_for_half,
       gaps::DOUBLE / (2 * n * total) AS gini
FROM ranked JOIN pairs USING (agency)
GROUP BY agency, n, total, gaps
