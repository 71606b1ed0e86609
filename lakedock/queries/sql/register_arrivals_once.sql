-- uses: messages
SELECT bucket, key_path, created, file, max(file_size) AS file_size, sum(deliveries)::BIGINT AS announcements,
       'Registered' AS state
FROM announced ANTI JOIN file_reg USING (bucket, key_path, created)
WHERE bucket = 'raw-landing' AND starts_with(key_path, 'land/') AND created IS NOT NULL
GROUP BY bucket, key_path, created, file
