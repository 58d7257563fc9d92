SELECT *, count(*) OVER earlier AS earlier_tickets, min(valor_passagem) OVER earlier AS earlier_min,
       (sum(valor_passagem) OVER earlier)::DOUBLE / earlier_tickets AS earlier_mean,
       valor_passagem / earlier_mean AS ratio
FROM routed_fares
WHERE data_emissao IS NOT NULL
WINDOW earlier AS (
    PARTITION BY uf_origem_ida, cidade_origem_ida, uf_destino_ida, cidade_destino_ida, meio_transporte
    ORDER BY data_emissao RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
