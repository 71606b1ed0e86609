-- uses: messages
SELECT message_id, record_no, string_split(principal, ':')[-1] AS owner_acc, bucket, region, key_path, file,
       file_size, string_split(file, '.')[-1] AS file_ext, created
FROM announced WHERE shape = 'records'
