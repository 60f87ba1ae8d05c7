-- uses: temperature_errors, distinct_reports
WITH moved AS (
    SELECT *, to_hours(24 * greatest(1, ceil(epoch(target_finish - issued_at) / 86400))::BIGINT) AS back,
           target_start - back AS past_start, target_finish - back AS past_finish
    FROM temperature_errors
), past_means AS (
    SELECT zone_id, past_start, past_finish, avg(temp_c) AS past_temp_c
    FROM (SELECT DISTINCT zone_id, past_start, past_finish FROM moved) JOIN distinct_reports USING (zone_id)
    WHERE observed_at >= past_start AND observed_at < past_finish AND temp_c IS NOT NULL
    GROUP BY ALL
)
SELECT service_id, lead_day, count(*) AS errors, avg(abs(temp_error)) AS mae,
       avg(abs(past_temp_c - obs_temp_c)) AS persistence_mae,
       CASE WHEN persistence_mae >= 1e-9 THEN 1 - mae / persistence_mae END AS skill
FROM moved JOIN past_means USING (zone_id, past_start, past_finish)
GROUP BY service_id, lead_day
