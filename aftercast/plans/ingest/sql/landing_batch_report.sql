-- uses: file_faults
SELECT provider, landed_at::DATE AS landed_day, coalesce(reason, 'ok') AS outcome,
       count(*) AS files, sum(body_bytes)::BIGINT AS total_bytes, min(file_path) AS first_path
FROM file_faults
GROUP BY ALL
