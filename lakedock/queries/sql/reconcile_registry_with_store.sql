SELECT bucket, key_path, coalesce(r.registrations, 0) AS registrations, registered_size, actual_size,
       CASE WHEN r.registrations IS NULL THEN 'unregistered'
            WHEN actual_size IS NULL THEN 'missing_object'
            WHEN registered_size != actual_size THEN 'size_differs'
            WHEN r.registrations > 1 THEN 'registered_twice'
            ELSE 'ok' END AS status
FROM (
    SELECT bucket, key_path, file_size AS registered_size,
           count(*) OVER (PARTITION BY bucket, key_path) AS registrations
    FROM file_reg QUALIFY row_number() OVER (PARTITION BY bucket, key_path ORDER BY created DESC, id DESC) = 1
) r
FULL JOIN (SELECT bucket, key_path, octet_length(content) AS actual_size FROM landed_objects) o USING (bucket, key_path)
WHERE r.registrations IS NOT NULL OR (bucket = 'raw-landing' AND starts_with(key_path, 'land/'))
