-- uses: incoming_movies
SELECT *, CASE WHEN movie_id IS NULL THEN 'null_key'
               WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'returning' ELSE 'new' END AS kind
FROM versions ANTI JOIN (SELECT movie_id FROM movies WHERE is_current) USING (movie_id)
