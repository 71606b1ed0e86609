-- uses: routed
SELECT table_id, table_nm, coalesce(files, 0) AS files, coalesce(waiting_files, 0) AS waiting_files,
       longest_wait_ms, silent_ms, longest_silence_ms, coalesce(silent_ms > longest_silence_ms, false) AS is_overdue
FROM entity_catalog
LEFT JOIN (
    SELECT table_id, count(*) AS waiting_files,
           floor((epoch_us(TIMESTAMP '2025-04-01') - epoch_us(min(created))) / 1000)::BIGINT AS longest_wait_ms
    FROM routed WHERE state = 'Registered' GROUP BY table_id
) USING (table_id)
LEFT JOIN (
    SELECT table_id, count(*) AS files, max(gap) // 1000 AS longest_silence_ms,
           floor((epoch_us(TIMESTAMP '2025-04-01') - max(landed)) / 1000)::BIGINT AS silent_ms
    FROM (
        SELECT *, landed - lag(landed) OVER (PARTITION BY table_id ORDER BY landed) AS gap
        FROM (
            SELECT min(e.table_id) AS table_id, epoch_us(last_modified) AS landed
            FROM landed_objects
            JOIN entity_catalog e ON try(regexp_matches(split_part(key_path, '/', -1), '(?s)' || e.file_pattern))
            GROUP BY bucket, key_path, last_modified
        )
    ) GROUP BY table_id
) USING (table_id)
