SELECT *, current_rows = 1 AND gaps + overlap_count + backward_rows + flag_errors = 0 AS sound
FROM (
    SELECT movie_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
           count(*) FILTER (end_date < next_start) AS gaps,
           count(*) FILTER (next_start IS NOT NULL AND (end_date IS NULL OR end_date > next_start)) AS overlap_count,
           count(*) FILTER (end_date < effective_date) AS backward_rows,
           count(*) FILTER (is_current = (end_date IS NOT NULL)) AS flag_errors
    FROM (
        SELECT *, lead(effective_date) OVER chain AS next_start
        FROM movies WHERE movie_id IS NOT NULL
        WINDOW chain AS (PARTITION BY movie_id ORDER BY effective_date, end_date NULLS LAST)
    )
    GROUP BY movie_id
)
