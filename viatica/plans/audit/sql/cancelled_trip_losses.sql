SELECT *, (sum(outstanding) OVER (PARTITION BY agency))::DECIMAL(20, 2) AS agency_outstanding
FROM (
    SELECT id_viagem, agency, data_inicio,
           coalesce(sum(valor) FILTER (tipo_pagamento <> 'DEVOLUÇÃO'), 0)::DECIMAL(20, 2) AS paid,
           coalesce(sum(valor) FILTER (tipo_pagamento = 'DEVOLUÇÃO'), 0)::DECIMAL(20, 2) AS refunded,
           (paid - refunded)::DECIMAL(20, 2) AS outstanding
    FROM trips JOIN payments USING (id_viagem)
    WHERE situacao = 'Não realizada'
    GROUP BY 1, 2, 3
)
WHERE outstanding > 0
