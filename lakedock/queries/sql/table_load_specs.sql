SELECT table_id, database_nm || '.' || table_nm AS target_table, scd_type, coalesce(header_row, false) AS has_header,
       coalesce(nullif(delim_cd, ''), ',') AS delimiter,
       CASE WHEN file_encd IS NULL OR upper(file_encd) = 'UTF8' THEN 'UTF-8'
            WHEN upper(file_encd) = 'LATIN1' THEN 'ISO-8859-1'
            WHEN upper(file_encd) IN ('UTF-8', 'ISO-8859-1', 'US-ASCII', 'UTF-16', 'UTF-16BE', 'UTF-16LE', 'UTF-32')
            THEN upper(file_encd) END AS encoding,
       coalesce(a.key_cols, []) AS key_cols, coalesce(a.non_key_cols, []) AS non_key_cols,
       coalesce(a.tracked_cols, []) AS tracked_cols
FROM entity_catalog LEFT JOIN (
    SELECT table_id, list(col_nm ORDER BY ordinal_pos) FILTER (primary_key_ind) AS key_cols,
           list(col_nm ORDER BY ordinal_pos) FILTER (primary_key_ind IS NOT TRUE) AS non_key_cols,
           list(col_nm ORDER BY ordinal_pos) FILTER (scd_col_ind) AS tracked_cols
    FROM attribute_catalog GROUP BY table_id
) a USING (table_id)
