SELECT row_number() OVER (ORDER BY load_number, id_viagem, data_emissao NULLS FIRST,
                                   valor_passagem NULLS FIRST, taxa_servico NULLS FIRST) AS id_passagem,
       load_number, id_viagem, data_emissao, valor_passagem, taxa_servico
FROM (SELECT *, if(data_emissao < DATE '2025-04-01', 1, 2) AS load_number FROM tickets)
