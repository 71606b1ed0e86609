SELECT change_id, file_id, from_state, new_state, job_id, changed_at
FROM (
    SELECT c.*, coalesce(lag(new_state) OVER (PARTITION BY file_id ORDER BY changed_at, change_id), state) AS from_state
    FROM (SELECT DISTINCT * FROM file_state_changes) c LEFT JOIN file_reg f ON f.id = c.file_id
)
WHERE from_state IS NULL OR NOT (
       from_state = 'Registered' AND new_state = 'Running'
    OR from_state = 'Running' AND new_state IN ('Ready', 'Failed', 'Discarded')
    OR from_state IN ('Ready', 'Discarded') AND new_state = 'Deleted'
    OR from_state IN ('Running', 'Ready', 'Failed') AND new_state = 'Registered'
)
