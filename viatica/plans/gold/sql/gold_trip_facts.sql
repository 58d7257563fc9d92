SELECT id_viagem, agency, data_inicio, duracao_dias, valor_total, p.*, k.*, l.*
FROM trips t,
LATERAL (
    SELECT count(*) AS payments,
           coalesce(sum(if(tipo_pagamento = 'DEVOLUÇÃO', -valor, valor)), 0)::DECIMAL(20, 2) AS net_paid
    FROM payments WHERE id_viagem = t.id_viagem
) p,
LATERAL (
    SELECT count(*) AS tickets,
           (coalesce(sum(valor_passagem), 0) + coalesce(sum(taxa_servico), 0))::DECIMAL(20, 2) AS ticket_cost
    FROM tickets WHERE id_viagem = t.id_viagem
) k,
LATERAL (
    SELECT count(*) AS legs, coalesce(sum(numero_diarias), 0)::DECIMAL(20, 2) AS per_diems,
           count(DISTINCT (destino_uf, destino_cidade)) FILTER (destino_cidade IS NOT NULL) AS places
    FROM legs WHERE id_viagem = t.id_viagem
) l
