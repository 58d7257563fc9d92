SELECT meio_transporte, coalesce(viagem_urgente = 'SIM', false) AS urgent,
       CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'after_start' WHEN days < 3 THEN '0-2'
            WHEN days < 7 THEN '3-6' WHEN days < 15 THEN '7-14' WHEN days < 30 THEN '15-29' ELSE '30+'
       END AS lead_band,
       count(*) AS tickets, sum(valor_passagem)::DECIMAL(20, 2) AS total_fare,
       sum(valor_passagem)::DOUBLE / count(*) AS mean_fare, mean_fare / any_value(mode_mean) AS fare_index
FROM (
    SELECT *, data_inicio - data_emissao AS days,
           avg(valor_passagem) OVER (PARTITION BY meio_transporte) AS mode_mean
    FROM tickets JOIN trips USING (id_viagem)
    WHERE valor_passagem > 0
)
GROUP BY 1, 2, 3
