SELECT table_nm, movie_id, count(*) AS referring_rows,
       CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'expired' ELSE 'unknown' END AS status
FROM (
    SELECT 'reviews' AS table_nm, movie_id FROM reviews
    UNION ALL SELECT 'cast_credits', movie_id FROM cast_credits
    UNION ALL SELECT 'crew_credits', movie_id FROM crew_credits
) used
WHERE movie_id IS NOT NULL AND NOT EXISTS (FROM movies WHERE movies.movie_id = used.movie_id AND is_current)
GROUP BY table_nm, movie_id
