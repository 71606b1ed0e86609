SELECT job_id, count(*) AS files,
       count(*) FILTER (class = 'discarded') AS discarded, count(*) FILTER (class = 'loaded') AS loaded,
       count(*) FILTER (class = 'failed') AS failed, count(*) FILTER (class = 'left_ready') AS left_ready,
       count(*) FILTER (class = 'unfinished') AS unfinished, min(earliest) AS started_at, max(latest) AS ended_at
FROM (
    SELECT job_id, min(changed_at) AS earliest, max(changed_at) AS latest,
           CASE WHEN bool_or(new_state = 'Discarded') THEN 'discarded'
                WHEN bool_or(new_state = 'Deleted') THEN 'loaded'
                WHEN bool_or(new_state = 'Failed') THEN 'failed'
                WHEN bool_or(new_state = 'Ready') THEN 'left_ready'
                ELSE 'unfinished' END AS class
    FROM file_state_changes WHERE job_id IS NOT NULL GROUP BY job_id, file_id
)
GROUP BY job_id
