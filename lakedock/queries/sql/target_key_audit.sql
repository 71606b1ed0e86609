WITH per_key AS (
    SELECT 'reviews' AS table_nm, review_id IS NULL AS has_null, count(*) AS n, count(*) AS live
    FROM reviews GROUP BY review_id
    UNION ALL
    SELECT 'cast_credits', movie_id IS NULL OR person_id IS NULL, count(*), count(*)
    FROM cast_credits GROUP BY movie_id, person_id
    UNION ALL
    SELECT 'movies', movie_id IS NULL, count(*), count(*) FILTER (is_current) FROM movies GROUP BY movie_id
    UNION ALL
    SELECT 'crew_credits', movie_id IS NULL OR person_id IS NULL OR job IS NULL, count(*), count(*) FILTER (is_current)
    FROM crew_credits GROUP BY movie_id, person_id, job
)
SELECT table_nm, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (NOT has_null) AS distinct_keys, count(*) FILTER (NOT has_null AND live > 1) AS repeated_keys,
       count(*) FILTER (NOT has_null AND live = 0) AS keys_without_live_row
FROM (VALUES ('reviews'), ('cast_credits'), ('movies'), ('crew_credits')) AS audited(table_nm)
LEFT JOIN per_key USING (table_nm) GROUP BY table_nm
