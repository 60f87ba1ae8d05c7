-- uses: paired_forecasts
-- What each pair adds to the mean score of each of the nine measures.
SELECT target_start, lead_hours, zone_id, service_id,
       abs(precipitation_mm - obs_precipitation_mm) AS score_precipitation_mm,
       (lower(trim(main_desc, ' ')) = obs_main_desc)::INT AS score_main_desc,
       (lower(trim(sub_desc, ' ')) = obs_sub_desc)::INT AS score_sub_desc,
       abs(temp_c - obs_temp_c) AS score_temp_c,
       abs(wind_speed_ms - obs_wind_speed_ms) AS score_wind_speed_ms,
       180 - abs(abs(wind_dir_deg - obs_wind_dir_deg) % 360 - 180) AS score_wind_dir_deg,
       (precipitation_prob - (obs_precipitation_mm > 0)::INT) ** 2 AS score_precipitation_prob,
       abs(uv_index - obs_uv_index) AS score_uv_index,
       (lower(trim(extra_conditions, ' ')) = obs_extra_conditions)::INT AS score_extra_conditions
FROM paired_forecasts
