WITH steps AS (
    SELECT *, lag(legs) OVER (PARTITION BY id_viagem ORDER BY sequencia_trecho) AS last_leg
    FROM legs
    WHERE sequencia_trecho IS NOT NULL
)
SELECT id_viagem, sequencia_trecho, problem, last_leg.sequencia_trecho AS previous_sequence
FROM steps, unnest([
    if(sequencia_trecho <> coalesce(last_leg.sequencia_trecho::BIGINT + 1, 1), 'sequence_gap', NULL),
    if(origem_cidade IS NOT NULL AND last_leg.destino_cidade IS NOT NULL
       AND (origem_cidade <> last_leg.destino_cidade OR origem_uf IS DISTINCT FROM last_leg.destino_uf),
       'place_jump', NULL),
    if(origem_data < last_leg.destino_data, 'time_reversal', NULL),
    if(destino_data < origem_data, 'ends_before_start', NULL)
]) AS problems(problem)
WHERE problem IS NOT NULL
