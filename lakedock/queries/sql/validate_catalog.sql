-- uses: routed
SELECT table_id, problem,
       (SELECT count(*) FROM routed r WHERE r.state = 'Registered' AND r.table_id = p.table_id) AS waiting_files
FROM (
    SELECT table_id, unnest([
        CASE WHEN try(regexp_matches('', file_pattern)) IS NULL THEN 'no_pattern' END,
        CASE WHEN coalesce(preproc, '') NOT IN ('na', 'unzip', 'exceltocsv') THEN 'unknown_preproc' END,
        CASE WHEN coalesce(scd_type, '') NOT IN ('1', '2') THEN 'unknown_scd_type' END,
        CASE WHEN upper(file_encd) NOT IN
            ('UTF-8', 'UTF8', 'ISO-8859-1', 'LATIN1', 'US-ASCII', 'UTF-16', 'UTF-16BE', 'UTF-16LE', 'UTF-32')
            THEN 'unknown_encoding' END,
        CASE WHEN width IS NULL THEN 'no_columns' END,
        CASE WHEN keys = 0 THEN 'no_key' END,
        CASE WHEN scd_type = '2' AND tracked = 0 THEN 'no_tracked_column' END,
        CASE WHEN names < width THEN 'repeated_column' END
    ]) AS problem
    FROM entity_catalog LEFT JOIN (
        SELECT table_id, count(*) AS width, count(DISTINCT lower(col_nm)) AS names,
               count(*) FILTER (primary_key_ind) AS keys, count(*) FILTER (scd_col_ind) AS tracked
        FROM attribute_catalog GROUP BY table_id
    ) USING (table_id)
    UNION
    SELECT table_id, 'no_entity' FROM attribute_catalog ANTI JOIN entity_catalog USING (table_id)
) p
WHERE problem IS NOT NULL
