-- Each distinct message with its fault, if any, and the objects that both shapes of message announce.
documents_sent AS (
    SELECT message_id, sent_at, body, count(*) AS deliveries,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM queue_messages GROUP BY message_id, sent_at, body
),
raw_objects AS (
    SELECT message_id, 'records' AS shape, record_no::INT AS record_no,
           r -> '$.userIdentity.principalId' AS principal, r -> '$.s3.bucket.name' AS bucket,
           r -> '$.awsRegion' AS region, r -> '$.s3.object.key' AS key, r -> '$.s3.object.size' AS size,
           r -> '$.eventTime' AS time
    FROM documents_sent, unnest(json_extract(doc, '$.Records[*]')) WITH ORDINALITY AS items(r, record_no)
    UNION ALL
    SELECT message_id, 'detail', 1, doc -> '$.detail.requester', doc -> '$.detail.bucket.name', doc -> '$.region',
           doc -> '$.detail.object.key', doc -> '$.detail.object.size', doc -> '$.time'
    FROM documents_sent
    WHERE (doc ->> '$.source') = 'aws.s3' AND (doc ->> '$."detail-type"') = 'Object Created'
),
typed_objects AS (
    SELECT message_id, shape, record_no,
           len([v FOR v IN [principal, bucket, region, key, size, time] IF json_type(v) != 'NULL']) < 6 AS lacks_field,
           CASE WHEN json_type(principal) = 'VARCHAR' THEN principal ->> '$' END AS principal,
           CASE WHEN json_type(bucket) = 'VARCHAR' THEN bucket ->> '$' END AS bucket,
           CASE WHEN json_type(region) = 'VARCHAR' THEN region ->> '$' END AS region,
           CASE WHEN json_type(key) = 'VARCHAR' THEN key ->> '$' END AS key,
           CASE WHEN json_type(size) IN ('BIGINT', 'UBIGINT') THEN try_cast(size ->> '$' AS BIGINT) END AS file_size,
           CASE WHEN regexp_full_match(time ->> '$', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN make_timestamp(epoch_us(try_cast(time ->> '$' AS TIMESTAMPTZ))) END AS created
    FROM raw_objects
),
messages AS (
    SELECT d.*,
           CASE WHEN doc IS NULL THEN 'not_json'
                WHEN json_type(doc, '$.Records') != 'ARRAY' THEN 'records_not_list'
                WHEN lacks_field THEN 'missing_field'
                WHEN has_bad_value THEN 'bad_value' END AS reason
    FROM documents_sent d LEFT JOIN (
        SELECT message_id, bool_or(lacks_field) AS lacks_field,
               bool_or((principal || bucket || region || key || file_size || created) IS NULL) AS has_bad_value
        FROM typed_objects WHERE shape = 'records' GROUP BY message_id
    ) USING (message_id)
),
decoded_objects AS (
    -- One piece per character: a lead byte with its continuation bytes, a lone escape, or plain text.
    SELECT o.*, sent_at, deliveries,
           array_to_string([
               CASE WHEN len(piece) = 1 THEN piece ELSE coalesce(try(url_decode(piece)), chr(65533)) END
               FOR piece IN regexp_extract_all(
                   replace(key, '+', ' '),
                   '(?is)%[cd][0-9a-f]%[89ab][0-9a-f]|%e[0-9a-f](?:%[89ab][0-9a-f]){1,2}'
                   || '|%f[0-4](?:%[89ab][0-9a-f]){1,3}|%[0-9a-f]{2}|.')
           ], '') AS key_path
    FROM typed_objects o JOIN messages USING (message_id)
    WHERE shape = 'detail' OR reason IS NULL
),
announced AS (
    SELECT *, string_split(key_path, '/')[-1] AS file FROM decoded_objects
)
