-- uses: distinct_forecasts, distinct_reports
-- What was observed in each zone during each forecast interval and during each hour.
WITH intervals AS (
    SELECT zone_id, target_start, target_finish FROM distinct_forecasts
    UNION
    SELECT zone_id, date_trunc('hour', observed_at), date_trunc('hour', observed_at) + INTERVAL 1 HOUR
    FROM distinct_reports
), matched AS (
    SELECT * FROM intervals JOIN distinct_reports USING (zone_id)
    WHERE observed_at >= target_start AND observed_at < target_finish
), numbers AS (
    SELECT zone_id, target_start, target_finish,
           count(*) AS reports, count(DISTINCT station_id) AS stations, count(temp_c) AS readings,
           avg(precipitation_mm) AS obs_precipitation_mm, avg(temp_c) AS obs_temp_c,
           avg(wind_speed_ms) AS obs_wind_speed_ms, avg(precipitation_prob) AS obs_precipitation_prob,
           avg(uv_index) AS obs_uv_index, (max(precipitation_mm) > 0)::INT AS wet,
           avg(sin(radians(wind_dir_deg))) AS east, avg(cos(radians(wind_dir_deg))) AS north,
           avg(-wind_speed_ms * sin(radians(wind_dir_deg))) AS obs_u,
           avg(-wind_speed_ms * cos(radians(wind_dir_deg))) AS obs_v
    FROM matched
    GROUP BY ALL
), votes AS (
    SELECT zone_id, target_start, target_finish, measure, lower(trim(wording, ' ')) AS text, count(*) AS times
    FROM matched UNPIVOT (wording FOR measure IN (main_desc, sub_desc, extra_conditions))
    GROUP BY ALL
), texts AS (
    SELECT zone_id, target_start, target_finish,
           first(text ORDER BY times DESC, text) FILTER (measure = 'main_desc') AS obs_main_desc,
           first(text ORDER BY times DESC, text) FILTER (measure = 'sub_desc') AS obs_sub_desc,
           first(text ORDER BY times DESC, text) FILTER (measure = 'extra_conditions') AS obs_extra_conditions
    FROM votes
    GROUP BY ALL
)
SELECT *, CASE WHEN sqrt(east * east + north * north) >= 1e-9 THEN degrees(atan2(east, north)) END AS obs_wind_dir_deg
FROM numbers LEFT JOIN texts USING (zone_id, target_start, target_finish)
