SELECT nome_orgao_superior AS agency, date_trunc('month', data_inicio)::DATE AS start_month,
       count(earlier) AS trips_before, coalesce(sum(earlier), 0)::DECIMAL(20, 2) AS spend_before,
       count(later) AS trips_after, coalesce(sum(later), 0)::DECIMAL(20, 2) AS spend_after
FROM (
    SELECT nome_orgao_superior, data_inicio, valor_total AS earlier, NULL AS later FROM trips
    UNION ALL
    SELECT nome_orgao_superior, data_inicio, NULL, valor_total FROM revised_trips
)
GROUP BY 1, 2
