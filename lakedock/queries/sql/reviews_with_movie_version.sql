SELECT review_id, r.movie_id, posted_at, effective_date, title, status
FROM (SELECT review_id, movie_id, posted_at, row_number() OVER () AS row_id FROM reviews) r
LEFT JOIN movies m
       ON m.movie_id = r.movie_id AND effective_date <= posted_at AND coalesce(end_date, 'infinity') > posted_at
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY effective_date DESC, title NULLS LAST, status NULLS LAST) = 1
