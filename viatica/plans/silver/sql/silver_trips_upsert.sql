SELECT id_viagem, num_proposta, situacao, viagem_urgente, cod_orgao_superior, nome_orgao_superior,
       nome_viajante, cargo, data_inicio, data_fim, destinos, motivo, valor_diarias, valor_passagens,
       valor_devolucao, valor_outros_gastos, valor_total, duracao_dias, revision_id
FROM revised_trips
