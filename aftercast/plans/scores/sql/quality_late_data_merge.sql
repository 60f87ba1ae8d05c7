-- uses: temperature_errors, distinct_reports
WITH first_means AS (
    SELECT zone_id, target_start, target_finish, avg(temp_c) AS first_temp_c
    FROM (SELECT DISTINCT zone_id, target_start, target_finish FROM temperature_errors)
    JOIN distinct_reports USING (zone_id)
    WHERE observed_at >= target_start AND observed_at < target_finish AND received_at < TIMESTAMP '2022-01-01'
    GROUP BY ALL
)
SELECT target_day, zone_id, service_id, count(*) AS errors, avg(abs(temp_error)) AS mae,
       count(first_temp_c) AS first_errors, avg(abs(temp_c - first_temp_c)) AS first_mae
FROM temperature_errors LEFT JOIN first_means USING (zone_id, target_start, target_finish)
GROUP BY ALL
