-- The last staged line of each movie and every line without a key; then each movie row beside its line.
incoming AS (
    SELECT * FROM (SELECT DISTINCT * FROM staged_movies)
    QUALIFY movie_id IS NULL
         OR row_number() OVER (PARTITION BY movie_id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
),
compared AS (
    SELECT m.*, s AS line,
           CASE WHEN s.movie_id IS NOT NULL THEN list_filter([
               CASE WHEN m.title IS DISTINCT FROM s.title THEN 'title' END,
               CASE WHEN m.status IS DISTINCT FROM s.status THEN 'status' END,
               CASE WHEN m.release_date IS DISTINCT FROM s.release_date THEN 'release_date' END,
               CASE WHEN m.budget IS DISTINCT FROM s.budget THEN 'budget' END,
               CASE WHEN m.rating IS DISTINCT FROM s.rating THEN 'rating' END
           ], lambda name: name IS NOT NULL) END AS changed_cols
    FROM movies m LEFT JOIN incoming s ON m.movie_id = s.movie_id AND m.is_current
),
expired AS (
    SELECT movie_id, title, status, release_date, budget, rating, vote_count, overview, effective_date,
           CASE WHEN len(changed_cols) > 0 THEN TIMESTAMP '2025-04-01' ELSE end_date END AS end_date,
           CASE WHEN len(changed_cols) > 0 THEN false ELSE is_current END AS is_current
    FROM compared
),
versions AS (
    SELECT movie_id, title, status, release_date, budget, rating, vote_count, overview,
           TIMESTAMP '2025-04-01' AS effective_date, NULL::TIMESTAMP AS end_date, true AS is_current
    FROM incoming
)
