-- uses: routed
SELECT table_id, table_nm, coalesce(m.files, 0) AS matched, coalesce(w.files, 0) AS won,
       coalesce(w.bytes, 0)::BIGINT AS won_bytes, last_created,
       CASE WHEN m.files IS NULL THEN 'idle' WHEN w.files IS NULL THEN 'hidden' ELSE 'active' END AS status
FROM entity_catalog
LEFT JOIN (SELECT table_id, count(*) AS files FROM matches GROUP BY table_id) m USING (table_id)
LEFT JOIN (
    SELECT table_id, count(*) AS files, sum(file_size) AS bytes, max(created) AS last_created
    FROM routed GROUP BY table_id
) w USING (table_id)
