WITH declarations AS (
    SELECT id_viagem, unnest(['per_diem', 'refund', 'tickets']) AS item,
           unnest([valor_diarias, valor_devolucao, valor_passagens]) AS stated
    FROM trips
),
details AS (
    SELECT id_viagem, CASE tipo_pagamento WHEN 'DIÁRIAS' THEN 'per_diem' WHEN 'DEVOLUÇÃO' THEN 'refund' END
           AS item, coalesce(valor, 0) AS amount
    FROM payments
    UNION ALL
    SELECT id_viagem, 'tickets', coalesce(valor_passagem, 0) + coalesce(taxa_servico, 0) FROM tickets
)
SELECT id_viagem, item, coalesce(stated, 0)::DECIMAL(10, 2) AS declared,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS detailed,
       (declared - detailed)::DECIMAL(20, 2) AS difference, count(amount) AS detail_rows
FROM declarations LEFT JOIN details USING (id_viagem, item)
GROUP BY id_viagem, item, stated
HAVING difference <> 0
