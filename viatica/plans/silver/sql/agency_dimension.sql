WITH mentions(level, code, name) AS (
    SELECT 'agency', cod_orgao_superior, nome_orgao_superior FROM judged_trips
    UNION ALL SELECT 'agency', cod_orgao_superior, nome_orgao_superior FROM cleaned_payments
    UNION ALL SELECT 'body', cod_orgao_solicitante, nome_orgao_solicitante FROM judged_trips
    UNION ALL SELECT 'body', cod_orgao_pagador, nome_orgao_pagador FROM cleaned_payments
    UNION ALL SELECT 'unit', cod_ug_pagadora, nome_ug_pagadora FROM cleaned_payments
)
SELECT level, code, first(name ORDER BY uses DESC, name) AS name, count(*) AS spellings,
       sum(uses)::BIGINT AS mentions
FROM (SELECT *, count(*) AS uses FROM mentions WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2
