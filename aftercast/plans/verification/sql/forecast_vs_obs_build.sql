-- uses: paired_forecasts
-- The records as they are while none is large enough to be stored in several parts.
WITH by_service AS (
    SELECT zone_id, target_start, target_finish, service_id, service_name AS forecast_service,
           list(struct_pack(forecast_before_hr := lead_hours, place_id, precipitation_mm, main_desc, sub_desc, temp_c,
                            wind_speed_ms, wind_dir_deg, precipitation_prob, uv_index, extra_conditions)
                ORDER BY lead_hours, place_id, precipitation_mm NULLS FIRST, main_desc NULLS FIRST,
                         sub_desc NULLS FIRST, temp_c NULLS FIRST, wind_speed_ms NULLS FIRST, wind_dir_deg NULLS FIRST,
                         precipitation_prob NULLS FIRST, uv_index NULLS FIRST, extra_conditions NULLS FIRST)
               AS forecast_data
    FROM paired_forecasts LEFT JOIN services USING (service_id)
    GROUP BY ALL
), nested AS (
    SELECT zone_id, target_start, target_finish,
           list(struct_pack(service_id, forecast_service, forecast_data) ORDER BY service_id) AS forecasts
    FROM by_service
    GROUP BY ALL
), described AS (
    SELECT zone_id, struct_pack(id := zone_id, continent, country, cities, geography_json) AS forecast_zone FROM zones
)
SELECT zone_id, target_start, target_finish, forecast_zone,
       struct_pack(precipitation_mm := obs_precipitation_mm, main_desc := obs_main_desc, sub_desc := obs_sub_desc,
                   temp_c := obs_temp_c, wind_speed_ms := obs_wind_speed_ms,
                   wind_dir_deg := (round(obs_wind_dir_deg, 10) + 360) % 360,
                   precipitation_prob := obs_precipitation_prob, uv_index := obs_uv_index,
                   extra_conditions := obs_extra_conditions) AS observation_mean,
       forecasts
FROM nested JOIN interval_means USING (zone_id, target_start, target_finish) LEFT JOIN described USING (zone_id)
