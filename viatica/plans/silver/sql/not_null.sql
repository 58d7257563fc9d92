SELECT table_name, column_name, id_viagem, cleaned ->> 'num_proposta' AS num_proposta
FROM broken_rules
WHERE rule = 'not_null'
