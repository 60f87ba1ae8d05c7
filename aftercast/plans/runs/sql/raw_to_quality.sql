-- uses: kma_forecast_conform, nws_periods, nws_corners, owm_hourly_conform, point_zones, distinct_reports
WITH stated AS (
    SELECT 'kma' AS provider, zone_id, issued_at, target_start, temp_c
    FROM (SELECT * EXCLUDE (zone_id) FROM kma_forecast_conform)
    JOIN zone_grids ON nx BETWEEN nx_min AND nx_max AND ny BETWEEN ny_min AND ny_max
    UNION ALL
    SELECT 'nws', zone_id, issued_at, target_start, max(temp_c)
    FROM nws_periods JOIN nws_corners USING (geometry_json) JOIN point_zones USING (lon, lat)
    GROUP BY geometry_json, zone_id, issued_at, target_start
    UNION ALL
    SELECT 'owm', zone_id, issued_at, target_start, temp_c FROM owm_hourly_conform JOIN point_zones USING (lon, lat)
), measured AS (
    SELECT zone_id, target_start, avg(temp_c) AS obs_temp_c
    FROM (SELECT DISTINCT zone_id, target_start FROM stated) JOIN distinct_reports USING (zone_id)
    WHERE observed_at >= target_start AND observed_at < target_start + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT provider, floor(epoch(target_start - issued_at) / 86400)::BIGINT AS lead_day, count(*) AS errors,
       avg(temp_c - obs_temp_c) AS bias, avg(abs(temp_c - obs_temp_c)) AS mae
FROM stated JOIN measured USING (zone_id, target_start)
WHERE issued_at <= target_start AND temp_c - obs_temp_c IS NOT NULL
GROUP BY ALL
