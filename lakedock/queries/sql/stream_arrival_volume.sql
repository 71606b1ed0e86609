-- uses: messages
SELECT bucket, date_trunc('hour', created) AS hour_start, count(*) AS announcements,
       sum(file_size)::BIGINT AS total_bytes,
       count(*) FILTER (sent_at > created + INTERVAL 1 HOUR) AS late_announcements,
       max(floor((epoch_us(sent_at) - epoch_us(created)) / 1000))::BIGINT AS max_delay_ms
FROM announced WHERE shape = 'records'
GROUP BY ALL
