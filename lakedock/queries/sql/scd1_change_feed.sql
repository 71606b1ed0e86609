WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY arrived_at, file_id, line_no) AS turn
    FROM (SELECT DISTINCT * FROM staged_reviews)
),
earlier AS (SELECT *, 0 AS turn FROM reviews UNION ALL BY NAME SELECT * FROM lines),
compared AS (
    SELECT s.file_id, s.line_no, s.review_id, count(p.turn) AS previous_rows,
           list_filter([
               CASE WHEN bool_or(p.movie_id IS DISTINCT FROM s.movie_id) THEN 'movie_id' END,
               CASE WHEN bool_or(p.author IS DISTINCT FROM s.author) THEN 'author' END,
               CASE WHEN bool_or(p.score IS DISTINCT FROM s.score) THEN 'score' END,
               CASE WHEN bool_or(p.helpful_votes IS DISTINCT FROM s.helpful_votes) THEN 'helpful_votes' END,
               CASE WHEN bool_or(p.review_text IS DISTINCT FROM s.review_text) THEN 'review_text' END,
               CASE WHEN bool_or(p.posted_at IS DISTINCT FROM s.posted_at) THEN 'posted_at' END
           ], lambda name: name IS NOT NULL) AS differing
    FROM lines s LEFT JOIN earlier p ON p.review_id = s.review_id AND p.turn = s.turn - 1
    GROUP BY s.file_id, s.line_no, s.review_id
)
SELECT file_id, line_no, review_id,
       CASE WHEN previous_rows = 0 THEN 'insert' WHEN len(differing) > 0 THEN 'update' ELSE 'unchanged' END AS action,
       CASE WHEN previous_rows = 0 THEN [] ELSE differing END AS changed_cols
FROM compared
