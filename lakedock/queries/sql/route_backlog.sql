-- uses: routed
SELECT id, bucket, key_path, file, file_size, strftime(created, '%Y%m%d%H%M%S') AS time_text,
       CASE WHEN table_id IS NULL THEN 'Discarded' ELSE 'Running' END AS state,
       table_id, database_nm, table_nm, preproc,
       coalesce(nullif(lower(regexp_extract(file, '^[A-Za-z]{1,32}')), ''), 'dates') AS name,
       strftime(created, '%Y%m') AS subfolder
FROM routed LEFT JOIN entity_catalog USING (table_id) WHERE routed.state = 'Registered'
