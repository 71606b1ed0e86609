SELECT *, target_rows > 0 AS fatal
FROM (
    SELECT file_id, review_id, count(*) AS line_count, min(line_no) AS first_line_no,
           count(DISTINCT (review_id, movie_id, author, score, helpful_votes, review_text, posted_at)) AS variants,
           (SELECT count(*) FROM reviews r WHERE r.review_id = s.review_id) AS target_rows
    FROM (SELECT DISTINCT * FROM staged_reviews WHERE review_id IS NOT NULL) s
    GROUP BY file_id, review_id HAVING count(*) > 1
)
