SELECT depth, if(depth >= 1, tipo_pagamento, NULL) AS tipo_pagamento,
       if(depth >= 2, nome_orgao_pagador, NULL) AS nome_orgao_pagador,
       if(depth >= 3, nome_ug_pagadora, NULL) AS nome_ug_pagadora,
       count(*) AS payments, count(DISTINCT id_viagem) AS trips,
       coalesce(sum(valor), 0)::DECIMAL(20, 2) AS total_value, sum(valor)::DOUBLE / count(valor) AS mean_value
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM payments)
GROUP BY 1, 2, 3, 4
