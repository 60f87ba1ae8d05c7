-- uses: temperature_errors
WITH misses AS (
    SELECT zone_id, place_id, target_start, target_finish, lead_day, service_id, avg(abs(temp_error)) AS miss
    FROM temperature_errors
    GROUP BY ALL
)
SELECT a.service_id AS service_a, b.service_id AS service_b, count(*) AS cases,
       count(*) FILTER (round(a.miss - b.miss, 6) < 0) AS wins_a,
       count(*) FILTER (round(a.miss - b.miss, 6) > 0) AS wins_b,
       count(*) FILTER (round(a.miss - b.miss, 6) = 0) AS ties,
       avg(a.miss) AS mae_a, avg(b.miss) AS mae_b
FROM misses AS a JOIN misses AS b USING (zone_id, place_id, target_start, target_finish, lead_day)
WHERE a.service_id < b.service_id
GROUP BY ALL
