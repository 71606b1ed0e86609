-- uses: routed
SELECT regexp_replace(file, '[0-9]+', '#', 'g') AS name_shape, count(*) AS files,
       coalesce(sum(file_size), 0)::BIGINT AS total_bytes, count(DISTINCT owner_acc) AS owners,
       min(created) AS first_created, max(created) AS last_created
FROM routed WHERE table_id IS NULL GROUP BY name_shape
