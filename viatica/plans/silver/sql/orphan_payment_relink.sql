SELECT id_viagem, cod_orgao_superior, num_proposta, valor,
       CASE WHEN len(by_digits) = 1 THEN 'leading_zeros' WHEN len(by_proposal) = 1 THEN 'proposal'
            ELSE 'unmatched'
       END AS method,
       CASE WHEN len(by_digits) = 1 THEN by_digits[1] WHEN len(by_proposal) = 1 THEN by_proposal[1]
       END AS matched_id
FROM (
    SELECT p.*,
           (SELECT list(t.id_viagem) FROM trips t WHERE ltrim(t.id_viagem, '0') = ltrim(p.id_viagem, '0'))
           AS by_digits,
           (SELECT list(t.id_viagem) FROM trips t
            WHERE t.cod_orgao_superior = p.cod_orgao_superior AND t.num_proposta = p.num_proposta)
           AS by_proposal
    FROM checked_payments p ANTI JOIN judged_trips USING (id_viagem)
    WHERE broken = ''
)
