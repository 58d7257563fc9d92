SELECT table_name, column_name, id_viagem,
       CASE WHEN column_name = 'viagem_urgente' THEN 5
            WHEN column_name IN ('id_viagem', 'num_proposta', 'cod_orgao_superior') THEN 20
            WHEN column_name LIKE '%uf%' THEN 40
            WHEN column_name IN ('situacao', 'tipo_pagamento', 'meio_transporte') THEN 50
            WHEN column_name LIKE 'pais%' THEN 60
            WHEN column_name LIKE '%cidade%' THEN 80
            WHEN column_name IN ('destinos', 'motivo') THEN 4000
            ELSE 255
       END AS max_length,
       length(text)::INTEGER AS actual_length
FROM broken_rules
WHERE rule = 'length'
