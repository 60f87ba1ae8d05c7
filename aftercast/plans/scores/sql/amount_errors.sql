-- uses: paired_forecasts
-- One row per pair and amount that has both a forecast and an observed value.
SELECT * FROM (
    SELECT service_id, lead_day, precipitation_mm - obs_precipitation_mm AS precipitation_mm,
           temp_c - obs_temp_c AS temp_c, wind_speed_ms - obs_wind_speed_ms AS wind_speed_ms,
           uv_index - obs_uv_index AS uv_index
    FROM paired_forecasts
) UNPIVOT (miss FOR measure IN (precipitation_mm, temp_c, wind_speed_ms, uv_index))
