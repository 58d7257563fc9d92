SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY measure DESC, id_viagem))::INTEGER AS position,
       id_viagem, agency, destinos, duracao_dias, valor_total,
       CASE WHEN duracao_dias > 0 THEN valor_total::DOUBLE / duracao_dias END AS cost_per_day
FROM (
    SELECT 'cost' AS ranking, valor_total AS measure, * FROM trips
    UNION ALL
    SELECT 'duration', duracao_dias, * FROM trips WHERE duracao_dias IS NOT NULL
)
QUALIFY position <= 100
