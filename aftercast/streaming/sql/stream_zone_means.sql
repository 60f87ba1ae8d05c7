-- uses: distinct_reports
WITH windows AS (
    SELECT *, date_trunc('hour', observed_at) - to_hours(unnest([0, 1, 2])) AS window_start FROM distinct_reports
)
SELECT zone_id, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS reports,
       count(*) FILTER (received_at >= window_start + INTERVAL 3 HOUR) AS late_reports,
       avg(temp_c) AS temp_c, avg(precipitation_mm) AS precipitation_mm, avg(wind_speed_ms) AS wind_speed_ms
FROM windows
WHERE zone_id IS NOT NULL
GROUP BY zone_id, window_start
