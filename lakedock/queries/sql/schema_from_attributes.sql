WITH declared AS (
    SELECT table_id, row_number() OVER (PARTITION BY table_id ORDER BY ordinal_pos)::INT AS position, col_nm,
           CASE WHEN lower(data_type) IN ('long', 'integer', 'double', 'date', 'timestamp')
                THEN lower(data_type) ELSE 'string' END AS type_nm,
           coalesce(nullable, true) AS is_nullable, coalesce(primary_key_ind, false) AS is_key,
           coalesce(scd_col_ind, false) AS is_tracked
    FROM attribute_catalog SEMI JOIN entity_catalog USING (table_id)
)
SELECT * FROM declared
UNION ALL
SELECT table_id, width + unnest([1, 2, 3]), unnest(['effective_date', 'end_date', 'is_current']),
       unnest(['timestamp', 'timestamp', 'boolean']), unnest([false, true, false]), false, false
FROM (SELECT table_id, max(position) AS width FROM declared GROUP BY table_id)
JOIN entity_catalog USING (table_id) WHERE scd_type = '2'
