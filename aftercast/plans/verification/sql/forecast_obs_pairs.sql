-- uses: paired_forecasts
SELECT zone_id, service_id, place_id, issued_at, target_start, target_finish, lead_hours AS forecast_before_hr, reports,
       temp_c, precipitation_mm, wind_speed_ms, precipitation_prob, obs_temp_c, obs_precipitation_mm, obs_wind_speed_ms
FROM paired_forecasts
