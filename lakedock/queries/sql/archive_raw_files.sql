SELECT id, bucket, key_path, file, octet_length(content) AS size_bytes, sha256(content) AS sha256,
       coalesce(nullif(lower(regexp_extract(file, '^[A-Za-z]{1,32}')), ''), 'dates') AS name,
       strftime(created, '%Y%m') AS subfolder
FROM file_reg JOIN landed_objects USING (bucket, key_path)
