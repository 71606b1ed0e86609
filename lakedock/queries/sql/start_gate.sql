SELECT running, registered, running = 0 AND registered > 0 AS may_start,
       CASE WHEN registered > 0 THEN 'hasentries' ELSE 'emptyentries' END AS claim_type,
       CASE WHEN registered > 0 THEN 'hasentries' ELSE 'wronginput' END AS untyped_claim_type
FROM (
    SELECT count(*) FILTER (state = 'Running') AS running, count(*) FILTER (state = 'Registered') AS registered
    FROM file_reg
)
