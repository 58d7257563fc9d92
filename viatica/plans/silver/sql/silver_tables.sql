-- The Silver layer as common table expressions. Every other statement can select from these.
-- Each "checked" table has the cleaned and typed values, the broken row rules and the Raw values.
raw_cells AS (
    SELECT 'raw_viagem' AS table_name, * FROM raw_viagem UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_pagamento', * FROM raw_pagamento UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_passagem', * FROM raw_passagem UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_trecho', * FROM raw_trecho UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
all_trip_rows AS (
    SELECT NULL::BIGINT AS revision_id, NULL::TIMESTAMP AS revised_at, NULL::TIMESTAMP AS received_at,
           false AS withdrawn, *
    FROM raw_viagem
    UNION ALL BY NAME
    SELECT DISTINCT * FROM trip_revisions
),
cleaned_trip_rows AS (
    SELECT revision_id, revised_at, received_at, withdrawn,
           nullif(trim(COLUMNS(* EXCLUDE (revision_id, revised_at, received_at, withdrawn)), ' '), ''),
           [*COLUMNS(* EXCLUDE (revision_id, revised_at, received_at, withdrawn))] AS raw_values
    FROM all_trip_rows
),
cleaned_payments AS (
    SELECT nullif(trim(COLUMNS(*), ' '), ''), [*COLUMNS(*)] AS raw_values FROM raw_pagamento
),
cleaned_tickets AS (
    SELECT nullif(trim(COLUMNS(*), ' '), ''), [*COLUMNS(*)] AS raw_values FROM raw_passagem
),
cleaned_legs AS (
    SELECT nullif(trim(COLUMNS(*), ' '), ''), [*COLUMNS(*)] AS raw_values FROM raw_trecho
),
typed_texts AS (
    SELECT unnest([data_inicio, data_fim, valor_diarias, valor_passagens, valor_devolucao,
                   valor_outros_gastos]) AS text
    FROM cleaned_trip_rows
    UNION SELECT valor FROM cleaned_payments
    UNION SELECT unnest([valor_passagem, taxa_servico, data_emissao]) FROM cleaned_tickets
    UNION SELECT unnest([sequencia_trecho, origem_data, destino_data, numero_diarias]) FROM cleaned_legs
),
readings AS MATERIALIZED (
    SELECT text,
           CASE WHEN regexp_full_match(text, '[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?')
                THEN try_cast(try_cast(replace(replace(text, '.', ''), ',', '.') AS DECIMAL(38, 2))
                              AS DECIMAL(10, 2))
           END AS amount,
           CASE WHEN regexp_full_match(text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND text NOT LIKE '%0000'
                THEN try_strptime(text, '%d/%m/%Y')::DATE
           END AS day,
           CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS INTEGER) END AS whole
    FROM typed_texts
),
checked_trip_rows AS (
    SELECT t.* REPLACE (s.day AS data_inicio, e.day AS data_fim, d.amount AS valor_diarias,
                        p.amount AS valor_passagens, r.amount AS valor_devolucao,
                        o.amount AS valor_outros_gastos),
           (coalesce(d.amount, 0) + coalesce(p.amount, 0) + coalesce(o.amount, 0)
                - coalesce(r.amount, 0))::DECIMAL(12, 2) AS valor_total,
           (e.day - s.day + 1)::INTEGER AS duracao_dias,
           t AS cleaned,
           concat_ws(',',
               if(d.amount < 0, 'check:valor_diarias', NULL),
               if(length(cargo) > 255, 'length:cargo', NULL),
               if(length(cod_orgao_superior) > 20, 'length:cod_orgao_superior', NULL),
               if(length(destinos) > 4000, 'length:destinos', NULL),
               if(length(id_viagem) > 20, 'length:id_viagem', NULL),
               if(length(motivo) > 4000, 'length:motivo', NULL),
               if(length(nome_orgao_superior) > 255, 'length:nome_orgao_superior', NULL),
               if(length(nome_viajante) > 255, 'length:nome_viajante', NULL),
               if(length(num_proposta) > 20, 'length:num_proposta', NULL),
               if(length(situacao) > 50, 'length:situacao', NULL),
               if(length(viagem_urgente) > 5, 'length:viagem_urgente', NULL),
               if(nome_orgao_superior IS NULL, 'not_null:nome_orgao_superior', NULL),
               if(e.text IS NOT NULL AND e.day IS NULL, 'type:data_fim', NULL),
               if(s.text IS NOT NULL AND s.day IS NULL, 'type:data_inicio', NULL),
               if(r.text IS NOT NULL AND r.amount IS NULL, 'type:valor_devolucao', NULL),
               if(d.text IS NOT NULL AND d.amount IS NULL, 'type:valor_diarias', NULL),
               if(o.text IS NOT NULL AND o.amount IS NULL, 'type:valor_outros_gastos', NULL),
               if(p.text IS NOT NULL AND p.amount IS NULL, 'type:valor_passagens', NULL)) AS broken
    FROM cleaned_trip_rows t
    LEFT JOIN readings s ON s.text = t.data_inicio
    LEFT JOIN readings e ON e.text = t.data_fim
    LEFT JOIN readings d ON d.text = t.valor_diarias
    LEFT JOIN readings p ON p.text = t.valor_passagens
    LEFT JOIN readings r ON r.text = t.valor_devolucao
    LEFT JOIN readings o ON o.text = t.valor_outros_gastos
),
checked_payments AS (
    SELECT t.* REPLACE (v.amount AS valor),
           t AS cleaned,
           concat_ws(',',
               if(v.amount < 0, 'check:valor', NULL),
               if(length(id_viagem) > 20, 'length:id_viagem', NULL),
               if(length(nome_orgao_pagador) > 255, 'length:nome_orgao_pagador', NULL),
               if(length(nome_ug_pagadora) > 255, 'length:nome_ug_pagadora', NULL),
               if(length(num_proposta) > 20, 'length:num_proposta', NULL),
               if(length(tipo_pagamento) > 50, 'length:tipo_pagamento', NULL),
               if(id_viagem IS NULL, 'not_null:id_viagem', NULL),
               if(tipo_pagamento IS NULL, 'not_null:tipo_pagamento', NULL),
               if(v.text IS NOT NULL AND v.amount IS NULL, 'type:valor', NULL)) AS broken
    FROM cleaned_payments t
    LEFT JOIN readings v ON v.text = t.valor
),
checked_tickets AS (
    SELECT t.* REPLACE (v.amount AS valor_passagem, f.amount AS taxa_servico, i.day AS data_emissao),
           CASE WHEN regexp_full_match(hora_emissao, '([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN i.day + try_cast(hora_emissao || ':00' AS TIME)
           END AS issued_at,
           t AS cleaned,
           concat_ws(',',
               if(f.amount < 0, 'check:taxa_servico', NULL),
               if(v.amount < 0, 'check:valor_passagem', NULL),
               if(length(cidade_destino_ida) > 80, 'length:cidade_destino_ida', NULL),
               if(length(cidade_origem_ida) > 80, 'length:cidade_origem_ida', NULL),
               if(length(id_viagem) > 20, 'length:id_viagem', NULL),
               if(length(meio_transporte) > 50, 'length:meio_transporte', NULL),
               if(length(pais_destino_ida) > 60, 'length:pais_destino_ida', NULL),
               if(length(pais_origem_ida) > 60, 'length:pais_origem_ida', NULL),
               if(length(uf_destino_ida) > 40, 'length:uf_destino_ida', NULL),
               if(length(uf_origem_ida) > 40, 'length:uf_origem_ida', NULL),
               if(id_viagem IS NULL, 'not_null:id_viagem', NULL),
               if(i.text IS NOT NULL AND i.day IS NULL, 'type:data_emissao', NULL),
               if(f.text IS NOT NULL AND f.amount IS NULL, 'type:taxa_servico', NULL),
               if(v.text IS NOT NULL AND v.amount IS NULL, 'type:valor_passagem', NULL)) AS broken
    FROM cleaned_tickets t
    LEFT JOIN readings v ON v.text = t.valor_passagem
    LEFT JOIN readings f ON f.text = t.taxa_servico
    LEFT JOIN readings i ON i.text = t.data_emissao
),
checked_legs AS (
    SELECT t.* REPLACE (q.whole AS sequencia_trecho, o.day AS origem_data, d.day AS destino_data,
                        n.amount AS numero_diarias),
           t AS cleaned,
           concat_ws(',',
               if(n.amount < 0, 'check:numero_diarias', NULL),
               if(length(destino_cidade) > 80, 'length:destino_cidade', NULL),
               if(length(destino_uf) > 40, 'length:destino_uf', NULL),
               if(length(id_viagem) > 20, 'length:id_viagem', NULL),
               if(length(meio_transporte) > 50, 'length:meio_transporte', NULL),
               if(length(origem_cidade) > 80, 'length:origem_cidade', NULL),
               if(length(origem_uf) > 40, 'length:origem_uf', NULL),
               if(id_viagem IS NULL, 'not_null:id_viagem', NULL),
               if(d.text IS NOT NULL AND d.day IS NULL, 'type:destino_data', NULL),
               if(n.text IS NOT NULL AND n.amount IS NULL, 'type:numero_diarias', NULL),
               if(o.text IS NOT NULL AND o.day IS NULL, 'type:origem_data', NULL),
               if(q.text IS NOT NULL AND q.whole IS NULL, 'type:sequencia_trecho', NULL)) AS broken
    FROM cleaned_legs t
    LEFT JOIN readings q ON q.text = t.sequencia_trecho
    LEFT JOIN readings o ON o.text = t.origem_data
    LEFT JOIN readings d ON d.text = t.destino_data
    LEFT JOIN readings n ON n.text = t.numero_diarias
),
judged_trips AS (
    SELECT *, CASE WHEN broken <> '' THEN 1
                   WHEN id_viagem IS NULL OR count_if(broken = '') OVER (PARTITION BY id_viagem) > 1 THEN 2
              END AS stage
    FROM checked_trip_rows
    WHERE revision_id IS NULL
),
trips AS (
    SELECT id_viagem, num_proposta, situacao, viagem_urgente, cod_orgao_superior, nome_orgao_superior,
           nome_viajante, cargo, data_inicio, data_fim, destinos, motivo, valor_diarias, valor_passagens,
           valor_devolucao, valor_outros_gastos, valor_total, duracao_dias,
           nome_orgao_superior AS agency, nullif(nome_viajante, 'SIGILOSO') AS traveller
    FROM judged_trips
    WHERE stage IS NULL
),
judged_payments AS (
    SELECT *, CASE WHEN broken <> '' THEN 1
                   WHEN id_viagem NOT IN (SELECT id_viagem FROM trips) THEN 3
              END AS stage
    FROM checked_payments
),
judged_tickets AS (
    SELECT *, CASE WHEN broken <> '' THEN 1
                   WHEN id_viagem NOT IN (SELECT id_viagem FROM trips) THEN 3
              END AS stage
    FROM checked_tickets
),
judged_legs AS (
    SELECT *, CASE WHEN broken <> '' THEN 1
                   WHEN sequencia_trecho IS NOT NULL
                        AND count_if(broken = '') OVER (PARTITION BY id_viagem, sequencia_trecho) > 1 THEN 2
                   WHEN id_viagem NOT IN (SELECT id_viagem FROM trips) THEN 3
              END AS stage
    FROM checked_legs
),
payments AS (
    SELECT id_viagem, num_proposta, nome_orgao_pagador, nome_ug_pagadora, tipo_pagamento, valor
    FROM judged_payments
    WHERE stage IS NULL
),
tickets AS (
    SELECT id_viagem, meio_transporte, pais_origem_ida, uf_origem_ida, cidade_origem_ida, pais_destino_ida,
           uf_destino_ida, cidade_destino_ida, valor_passagem, taxa_servico, data_emissao
    FROM judged_tickets
    WHERE stage IS NULL
),
legs AS (
    SELECT id_viagem, sequencia_trecho, origem_data, origem_uf, origem_cidade, destino_data, destino_uf,
           destino_cidade, meio_transporte, numero_diarias
    FROM judged_legs
    WHERE stage IS NULL
),
judged_rows AS (
    SELECT 'raw_viagem' AS table_name, id_viagem, stage, broken, raw_values, to_json(cleaned) AS cleaned,
           valor_total AS amount
    FROM judged_trips
    UNION ALL
    SELECT 'raw_pagamento', id_viagem, stage, broken, raw_values, to_json(cleaned), valor FROM judged_payments
    UNION ALL
    SELECT 'raw_passagem', id_viagem, stage, broken, raw_values, to_json(cleaned), valor_passagem
    FROM judged_tickets
    UNION ALL
    SELECT 'raw_trecho', id_viagem, stage, broken, raw_values, to_json(cleaned), numero_diarias FROM judged_legs
),
broken_rules AS (
    SELECT table_name, split_part(label, ':', 1) AS rule, split_part(label, ':', 2) AS column_name, id_viagem,
           cleaned, cleaned ->> column_name AS text
    FROM judged_rows, unnest(string_split(broken, ',')) AS labels(label)
    WHERE broken <> ''
),
revisions AS (
    SELECT * EXCLUDE (raw_values, cleaned, broken)
    FROM checked_trip_rows
    WHERE revision_id IS NOT NULL AND id_viagem IS NOT NULL AND (withdrawn OR broken = '')
),
last_revisions AS (
    SELECT * FROM revisions
    QUALIFY row_number() OVER (PARTITION BY id_viagem ORDER BY revised_at DESC, revision_id DESC) = 1
),
revised_trips AS (
    SELECT * EXCLUDE (agency, traveller) FROM trips ANTI JOIN last_revisions USING (id_viagem)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revised_at, received_at, withdrawn) FROM last_revisions WHERE NOT withdrawn
),
routed_fares AS (
    SELECT id_viagem, uf_origem_ida, cidade_origem_ida, uf_destino_ida, cidade_destino_ida, meio_transporte,
           data_emissao, valor_passagem
    FROM tickets
    WHERE cidade_origem_ida IS NOT NULL AND cidade_destino_ida IS NOT NULL AND valor_passagem > 0
),
trip_destinations AS (
    SELECT DISTINCT id_viagem, trim(piece, ' ') AS destination
    FROM trips, unnest(string_split(destinos, ',')) AS pieces(piece)
    WHERE trim(piece, ' ') <> ''
)
