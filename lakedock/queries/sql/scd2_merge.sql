-- uses: incoming_movies
SELECT * FROM expired
UNION ALL
SELECT * FROM versions ANTI JOIN (SELECT movie_id FROM expired WHERE is_current) USING (movie_id)
