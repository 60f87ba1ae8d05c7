-- uses: paired_forecasts
SELECT service_id, floor(epoch(target_finish - target_start) / 60)::BIGINT AS interval_minutes,
       count(DISTINCT (zone_id, target_start, target_finish)) AS records, count(*) AS entries,
       min(lead_hours) AS min_lead_hr, max(lead_hours) AS max_lead_hr,
       sqrt(avg((temp_c - obs_temp_c) ** 2)) AS temp_rmse,
       sqrt(avg((wind_speed_ms - obs_wind_speed_ms) ** 2)) AS wind_speed_rmse
FROM paired_forecasts
GROUP BY ALL
