SELECT id, f.state AS previous_state,
       CASE WHEN requeued THEN 'Registered' ELSE f.state END AS state,
       CASE WHEN requeued THEN TIMESTAMP '2025-04-01' ELSE f.last_updated END AS last_updated, requeued
FROM (
    SELECT *, state IN ('Running', 'Ready')
              AND coalesce(last_updated, created) < TIMESTAMP '2025-04-01' - INTERVAL 1 HOUR AS requeued
    FROM file_reg
) f
