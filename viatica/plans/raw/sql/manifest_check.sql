SELECT folder_id, file_name,
       CASE WHEN payload IS NULL THEN 'missing' WHEN octet_length(payload) = 0 THEN 'empty' ELSE 'ok'
       END AS status,
       octet_length(payload) AS size_bytes,
       bool_and(coalesce(octet_length(payload), 0) > 0) OVER (PARTITION BY folder_id) AS folder_complete
FROM (
    SELECT folder_id,
           unnest(['2025_Viagem.csv', '2025_Pagamento.csv', '2025_Passagem.csv', '2025_Trecho.csv']) AS file_name
    FROM (SELECT DISTINCT folder_id FROM landed_files)
)
LEFT JOIN landed_files USING (folder_id, file_name)
