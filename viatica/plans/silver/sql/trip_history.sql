WITH states AS (
    SELECT id_viagem, NULL AS revision_id, NULL AS revised_at,
           struct_pack(situacao, data_inicio, data_fim, valor_total) AS state
    FROM trips
    UNION ALL
    SELECT id_viagem, revision_id, revised_at,
           CASE WHEN NOT withdrawn THEN struct_pack(situacao, data_inicio, data_fim, valor_total) END
    FROM revisions
),
changes AS (
    SELECT * FROM states
    WINDOW in_order AS (PARTITION BY id_viagem ORDER BY revised_at NULLS FIRST, revision_id)
    QUALIFY row_number() OVER in_order = 1 OR state IS DISTINCT FROM lag(state) OVER in_order
),
periods AS (
    SELECT *, lead(revised_at) OVER (PARTITION BY id_viagem ORDER BY revised_at NULLS FIRST, revision_id)
              AS valid_to
    FROM changes
)
SELECT id_viagem,
       (row_number() OVER (PARTITION BY id_viagem ORDER BY revised_at NULLS FIRST, revision_id))::INTEGER
       AS version,
       revision_id, revised_at AS valid_from, valid_to, state.*
FROM periods
WHERE state IS NOT NULL
