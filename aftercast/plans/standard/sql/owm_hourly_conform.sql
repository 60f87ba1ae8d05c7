-- uses: owm_hours
SELECT lat, lon, issued_at, target_start, target_start + INTERVAL 1 HOUR AS target_finish,
       floor(epoch(target_start - issued_at) / 3600)::BIGINT AS lead_hours,
       max(coalesce(entry.rain.last_hr, 0) + coalesce(entry.snow.last_hr, 0)) AS precipitation_mm,
       max(entry.weather[1].main) AS main_desc, max(entry.weather[1].description) AS sub_desc,
       max(entry.temp - 273.15) AS temp_c, max(entry.wind_speed) AS wind_speed_ms, max(entry.wind_deg) AS wind_dir_deg,
       max(entry.pop) AS precipitation_prob, max(entry.uvi) AS uv_index
FROM owm_hours
GROUP BY ALL
