SELECT id, owner_acc, bucket, region, key_path, file, file_size, file_ext, created,
       coalesce(c.new_state, f.state) AS state,
       CASE WHEN c.file_id IS NULL THEN f.job_id ELSE c.job_id END AS job_id,
       coalesce(c.changed_at, f.last_updated) AS last_updated
FROM file_reg f LEFT JOIN (
    SELECT * FROM file_state_changes
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY changed_at DESC, change_id DESC) = 1
) c ON c.file_id = f.id
WHERE id NOT IN (SELECT file_id FROM file_state_changes WHERE new_state = 'Deleted')
