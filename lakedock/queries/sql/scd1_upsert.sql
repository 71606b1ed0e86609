WITH incoming AS (
    SELECT review_id, movie_id, author, score, helpful_votes, review_text, posted_at
    FROM (SELECT DISTINCT * FROM staged_reviews)
    QUALIFY review_id IS NULL
         OR row_number() OVER (PARTITION BY review_id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT incoming.* FROM incoming LEFT JOIN reviews USING (review_id)
UNION ALL
SELECT * FROM reviews ANTI JOIN incoming USING (review_id)
