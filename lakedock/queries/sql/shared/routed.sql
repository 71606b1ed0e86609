-- Every pair of a registered file and an entity whose pattern it matches, and each file's own entity.
matches AS (
    SELECT f.id, e.table_id
    FROM file_reg f JOIN entity_catalog e ON try(regexp_matches(f.file, '(?s)' || e.file_pattern))
),
routed AS (
    SELECT f.*, m.table_id
    FROM file_reg f LEFT JOIN (SELECT id, min(table_id) AS table_id FROM matches GROUP BY id) m USING (id)
)
