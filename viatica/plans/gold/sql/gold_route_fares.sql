SELECT uf_origem_ida, cidade_origem_ida, uf_destino_ida, cidade_destino_ida, meio_transporte,
       count(*) AS tickets, min(valor_passagem) AS min_fare,
       round(quantile_cont(valor_passagem::DOUBLE, 0.5), 3) AS median_fare,
       round(quantile_cont(valor_passagem::DOUBLE, 0.9), 3) AS p90_fare,
       max(valor_passagem) AS max_fare
FROM routed_fares
GROUP BY ALL
