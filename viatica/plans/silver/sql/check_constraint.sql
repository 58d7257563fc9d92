SELECT table_name, column_name, id_viagem, amount FROM broken_rules JOIN readings USING (text) WHERE rule = 'check'
