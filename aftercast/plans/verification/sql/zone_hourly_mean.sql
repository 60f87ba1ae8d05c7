-- uses: interval_means
SELECT zone_id, target_start AS hour_start, reports, stations, obs_precipitation_mm AS precipitation_mm,
       obs_main_desc AS main_desc, obs_sub_desc AS sub_desc, obs_temp_c AS temp_c, obs_wind_speed_ms AS wind_speed_ms,
       (round(obs_wind_dir_deg, 6) + 360) % 360 AS wind_dir_deg, obs_precipitation_prob AS precipitation_prob,
       obs_uv_index AS uv_index, obs_extra_conditions AS extra_conditions
FROM interval_means
WHERE target_start = date_trunc('hour', target_start) AND target_finish = target_start + INTERVAL 1 HOUR
