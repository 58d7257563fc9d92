SELECT id_viagem, tipo_pagamento, valor, count(*) AS copies, count(DISTINCT nome_ug_pagadora) AS paying_units,
       (sum(valor) - valor)::DECIMAL(20, 2) AS excess
FROM payments
WHERE valor > 0
GROUP BY 1, 2, 3
HAVING count(*) >= 2
