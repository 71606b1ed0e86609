SELECT bucket, key_path, first_value(bucket) OVER same AS original_bucket,
       first_value(key_path) OVER same AS original_key_path,
       octet_length(content) AS size_bytes, row_number() OVER same - 1 AS copy_no
FROM landed_objects WHERE octet_length(content) > 0
WINDOW same AS (PARTITION BY content ORDER BY last_modified, bucket, key_path)
QUALIFY copy_no > 0
