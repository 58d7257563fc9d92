WITH months AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS as_of_month FROM trip_revisions),
versions AS (
    SELECT id_viagem, agency, valor_total, false AS withdrawn FROM trips
    UNION ALL BY NAME
    SELECT id_viagem, nome_orgao_superior AS agency, valor_total, withdrawn, revision_id, revised_at, received_at
    FROM revisions
),
known AS (
    SELECT * FROM months JOIN versions ON received_at IS NULL OR received_at < as_of_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY as_of_month, id_viagem
                               ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
)
SELECT as_of_month, agency, count(*) AS trips, count(revision_id) AS revised_trips,
       sum(valor_total)::DECIMAL(20, 2) AS total_spend
FROM known
WHERE NOT withdrawn
GROUP BY 1, 2
