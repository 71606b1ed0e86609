SELECT movie_id, person_id, credited_as, job, day_rate, remark, effective_date,
       CASE WHEN movie_id IS NULL OR person_id IS NULL OR job IS NULL THEN 1
            ELSE count(*) OVER (PARTITION BY movie_id, person_id, job) END AS valid_versions
FROM crew_credits
WHERE effective_date <= TIMESTAMP '2024-01-01' AND (end_date IS NULL OR end_date > TIMESTAMP '2024-01-01')
