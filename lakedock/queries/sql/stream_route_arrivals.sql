-- uses: messages
SELECT message_id, record_no, bucket, key_path, file, table_id, preproc,
       CASE WHEN table_id IS NULL THEN 'discarded' ELSE 'routed' END AS decision
FROM announced LEFT JOIN entity_catalog ON try(regexp_matches(file, '(?s)' || file_pattern))
WHERE shape = 'records'
QUALIFY row_number() OVER (PARTITION BY message_id, record_no ORDER BY table_id) = 1
