WITH rejected AS (
    SELECT id_viagem, count(*) AS trip_rows, if(count_if(broken = '') >= 2, 'primary_key', 'row_rules') AS cause
    FROM judged_trips ANTI JOIN trips USING (id_viagem)
    WHERE id_viagem IS NOT NULL
    GROUP BY 1
)
SELECT id_viagem, trip_rows, cause,
       count(*) FILTER (table_name = 'raw_pagamento') AS payments_lost,
       count(*) FILTER (table_name = 'raw_passagem') AS tickets_lost,
       count(*) FILTER (table_name = 'raw_trecho') AS legs_lost,
       coalesce(sum(amount) FILTER (table_name = 'raw_pagamento'), 0)::DECIMAL(20, 2) AS value_lost
FROM rejected LEFT JOIN (SELECT * FROM judged_rows WHERE stage = 3) USING (id_viagem)
GROUP BY 1, 2, 3
