-- uses: dated_polls
SELECT point_key, modified_at, polled_at,
       'metno/hourly/metno_hr_fc_' || point_key || strftime(polled_at, '_%Y-%m-%d_%H-%M.json') AS file_path,
       max(body_bytes) AS body_bytes
FROM dated_polls AS poll
WHERE modified_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM dated_polls AS earlier
    WHERE earlier.point_key = poll.point_key AND earlier.polled_at < poll.polled_at
      AND earlier.modified_at >= poll.modified_at
)
GROUP BY ALL
