SELECT *, net_paid::DOUBLE / nullif(sum(net_paid) OVER (PARTITION BY agency), 0) AS agency_share
FROM (
    SELECT agency, nome_orgao_pagador, count(*) AS payments,
           coalesce(sum(valor) FILTER (tipo_pagamento = 'DIÁRIAS'), 0)::DECIMAL(20, 2) AS per_diems,
           coalesce(sum(valor) FILTER (tipo_pagamento = 'PASSAGEM'), 0)::DECIMAL(20, 2) AS fares,
           coalesce(sum(valor) FILTER (tipo_pagamento = 'DEVOLUÇÃO'), 0)::DECIMAL(20, 2) AS refunds,
           (coalesce(sum(valor), 0) - per_diems - fares - refunds)::DECIMAL(20, 2) AS other,
           (per_diems + fares + other - refunds)::DECIMAL(20, 2) AS net_paid
    FROM payments JOIN trips USING (id_viagem)
    GROUP BY 1, 2
)
