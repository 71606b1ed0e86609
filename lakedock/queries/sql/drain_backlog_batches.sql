-- uses: routed
SELECT (place - 1) // 100 + 1 AS batch_no, count(*) AS files, arg_min(id, place) AS first_id,
       arg_max(id, place) AS last_id, count(table_id) AS entries, count(*) - count(table_id) AS discarded,
       count(DISTINCT table_id) AS target_tables, coalesce(sum(file_size), 0)::BIGINT AS total_bytes
FROM (SELECT *, row_number() OVER (ORDER BY created, id) AS place FROM routed WHERE state = 'Registered')
GROUP BY batch_no
