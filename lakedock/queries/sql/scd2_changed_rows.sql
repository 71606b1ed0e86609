-- uses: incoming_movies
SELECT movie_id, effective_date, line.file_id AS file_id, line.line_no AS line_no, changed_cols
FROM compared WHERE len(changed_cols) > 0
