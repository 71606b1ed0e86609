-- uses: messages
SELECT message_id, key_path, file_size, created
FROM announced WHERE shape = 'detail' AND bucket = 'raw-landing' AND starts_with(key, 'land/')
