-- uses: nws_periods
SELECT geometry_json, issued_at, target_start, target_finish,
       floor(epoch(target_start - issued_at) / 3600)::BIGINT AS lead_hours,
       max(temp_c) AS temp_c, max(wind_speed_ms) AS wind_speed_ms, max(wind_dir_deg) AS wind_dir_deg,
       max(sub_desc) AS sub_desc
FROM nws_periods
WHERE target_finish IS NOT NULL
GROUP BY ALL
