SELECT grouping(origem_uf, destino_uf, meio_transporte)::INTEGER AS rolled_up, origem_uf, destino_uf,
       meio_transporte, count(*) AS legs, count(DISTINCT id_viagem) AS trips,
       coalesce(sum(numero_diarias), 0)::DECIMAL(20, 2) AS per_diems,
       count(*) / (SELECT count(*) FROM legs) AS leg_share
FROM legs
GROUP BY CUBE (origem_uf, destino_uf, meio_transporte)
HAVING count(*) > 0
