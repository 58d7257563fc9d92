WITH terms AS (
    SELECT DISTINCT id_viagem, agency, lower(word) AS term
    FROM trips, unnest(regexp_extract_all(motivo, '\p{L}+')) AS words(word)
    WHERE length(word) >= 4
),
scored AS (
    SELECT agency, term, count(*) AS trips, all_trips,
           count(*) * ln((SELECT count(motivo) FROM trips) / all_trips) AS score
    FROM terms JOIN (SELECT term, count(*) AS all_trips FROM terms GROUP BY 1) USING (term)
    GROUP BY agency, term, all_trips
)
SELECT agency, (row_number() OVER (PARTITION BY agency ORDER BY score DESC, term))::INTEGER AS position,
       term, trips, all_trips, score
FROM scored
QUALIFY position <= 10
