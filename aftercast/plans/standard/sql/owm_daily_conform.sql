WITH entries AS (
    SELECT lat, lon, to_timestamp(current_dt)::TIMESTAMP AS issued_at, to_seconds(timezone_offset) AS east,
           unnest(daily) AS entry
    FROM raw_owm
), placed AS (
    SELECT *, (to_timestamp(entry.dt)::TIMESTAMP + east)::DATE - east AS target_start FROM entries
)
SELECT lat, lon, issued_at, target_start, target_start + INTERVAL 24 HOUR AS target_finish,
       floor(epoch(target_start - issued_at) / 3600)::BIGINT AS lead_hours,
       max(entry.temp.day - 273.15) AS temp_c,
       max(entry.temp.min - 273.15) AS temp_min_c, max(entry.temp.max - 273.15) AS temp_max_c,
       max((coalesce(entry.rain, 0) + coalesce(entry.snow, 0)) / 24) AS precipitation_mm,
       max(entry.pop) AS precipitation_prob, max(entry.wind_speed) AS wind_speed_ms,
       max(entry.wind_deg) AS wind_dir_deg, max(entry.uvi) AS uv_index, max(entry.weather[1].main) AS main_desc
FROM placed
WHERE COLUMNS(['lat', 'lon', 'issued_at', 'target_start']) IS NOT NULL
GROUP BY ALL
