SELECT * EXCLUDE (middle), middle::DOUBLE AS median_fare, valor_passagem::DOUBLE / middle AS ratio
FROM (
    SELECT *, count(*) OVER route AS route_tickets, median(valor_passagem::DECIMAL(12, 3)) OVER route AS middle
    FROM routed_fares
    WINDOW route AS (
        PARTITION BY uf_origem_ida, cidade_origem_ida, uf_destino_ida, cidade_destino_ida, meio_transporte
    )
)
WHERE route_tickets >= 5 AND valor_passagem > 3 * middle
