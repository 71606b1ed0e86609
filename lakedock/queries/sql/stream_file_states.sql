SELECT file_id, new_state AS state, job_id, changed_at AS last_updated, changes, first_changed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY changed_at, change_id) AS place,
           count(*) OVER (PARTITION BY file_id) AS changes,
           min(changed_at) OVER (PARTITION BY file_id) AS first_changed_at
    FROM (SELECT DISTINCT * FROM file_state_changes)
)
QUALIFY place = coalesce(min(place) FILTER (new_state = 'Deleted') OVER (PARTITION BY file_id), changes)
