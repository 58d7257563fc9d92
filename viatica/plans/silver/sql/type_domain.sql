SELECT table_name, column_name, id_viagem,
       CASE WHEN column_name LIKE '%data%' THEN 'date' WHEN column_name = 'sequencia_trecho' THEN 'integer'
            ELSE 'amount'
       END AS expected_type,
       text AS bad_text
FROM broken_rules
WHERE rule = 'type'
