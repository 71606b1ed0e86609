-- uses: routed
SELECT id, table_id, database_nm || '.' || table_nm AS target_table, row_number() OVER in_turn AS load_no,
       count(*) OVER (PARTITION BY table_id) AS table_files,
       (sum(coalesce(file_size, 0)) OVER in_turn)::BIGINT AS bytes_so_far
FROM routed JOIN entity_catalog USING (table_id) WHERE state = 'Registered'
WINDOW in_turn AS (PARTITION BY table_id ORDER BY created, id)
