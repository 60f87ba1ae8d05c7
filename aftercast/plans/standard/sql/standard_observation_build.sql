-- uses: located_reports
SELECT station_id, service_id, obs_service.name AS service_name, obs_service.website AS website, lon, lat, observed_at,
       precipitation_mm, main_desc, sub_desc, temp_c, wind_speed_ms, wind_dir_deg, precipitation_prob, uv_index,
       extra_conditions
FROM located_reports
UNION
SELECT NULL, service_id, 'owm', website, lon, lat, to_timestamp(current_dt)::TIMESTAMP,
       coalesce(current_rain.last_hr, 0) + coalesce(current_snow.last_hr, 0),
       current_weather[1].main, current_weather[1].description,
       current_temp - 273.15, current_wind_speed, current_wind_deg, NULL, current_uvi, NULL
FROM raw_owm LEFT JOIN (SELECT * FROM services WHERE service_name = 'owm' ORDER BY service_id LIMIT 1) ON true
WHERE current_dt IS NOT NULL
