-- uses: incoming_movies
SELECT * FROM expired
