SELECT CASE stage WHEN 1 THEN 'row_rules' WHEN 3 THEN 'foreign_key' ELSE 'accepted' END AS outcome,
       if(stage IS NULL, agency, NULL) AS agency, count(*) AS payments,
       coalesce(sum(valor), 0)::DECIMAL(20, 2) AS total_value
FROM judged_payments LEFT JOIN trips USING (id_viagem)
GROUP BY 1, 2
