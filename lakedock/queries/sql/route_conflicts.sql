-- uses: routed
SELECT id, file, list(table_id ORDER BY table_id) AS table_ids, min(table_id) AS chosen_table_id
FROM file_reg JOIN matches USING (id) GROUP BY id, file HAVING count(*) > 1
