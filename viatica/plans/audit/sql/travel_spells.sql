WITH absences AS (
    SELECT * FROM trips WHERE traveller IS NOT NULL AND situacao = 'Realizada' AND duracao_dias >= 1
),
-- A spell begins on a day of departure whose eve no trip of the traveller covers.
beginnings AS (
    SELECT DISTINCT traveller, data_inicio AS first_day
    FROM absences a
    WHERE NOT EXISTS (
        SELECT 1 FROM absences b
        WHERE b.traveller = a.traveller AND a.data_inicio - 1 BETWEEN b.data_inicio AND b.data_fim
    )
)
SELECT a.traveller, first_day, max(data_fim) AS last_day, (max(data_fim) - first_day + 1)::INTEGER AS days,
       count(*) AS trips, sum(valor_total)::DECIMAL(20, 2) AS total_spend
FROM absences a ASOF JOIN beginnings b ON a.traveller = b.traveller AND a.data_inicio >= b.first_day
GROUP BY 1, 2
