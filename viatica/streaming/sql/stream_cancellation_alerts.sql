SELECT revision_id, id_viagem, revised_at, issued_at, valor_passagem
FROM revisions JOIN checked_tickets USING (id_viagem)
WHERE (withdrawn OR situacao = 'Não realizada') AND broken = ''
  AND issued_at BETWEEN revised_at - INTERVAL 60 DAYS AND revised_at
