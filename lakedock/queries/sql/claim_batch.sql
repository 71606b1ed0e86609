SELECT id, 's3://' || bucket || '/' || key_path AS object_path, file, file_size,
       strftime(created, '%Y%m%d%H%M%S') AS time_text,
       'Running' AS state, 'run-1' AS job_id, TIMESTAMP '2025-04-01' AS last_updated
FROM (SELECT * FROM file_reg WHERE state = 'Registered' ORDER BY created, id LIMIT 100)
