-- uses: incoming_movies
SELECT movie_id, effective_date, vote_count AS kept_vote_count, line.vote_count AS lost_vote_count,
       overview AS kept_overview, line.overview AS lost_overview
FROM compared
WHERE len(changed_cols) = 0 AND (vote_count IS DISTINCT FROM line.vote_count OR overview IS DISTINCT FROM line.overview)
