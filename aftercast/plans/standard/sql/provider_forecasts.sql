-- uses: kma_forecast_conform, nws_forecast_conform, owm_hourly_conform, owm_daily_conform, point_zones
-- The standard forecasts of all four providers, but for the place_id that is hashed from the place.
WITH metno_steps AS (
    SELECT 'metno' AS provider, lat, lon, issued_at, target_start, target_finish, lead_hours,
           max(COLUMNS('temp_c|wind_.*|precipitation_.*|sub_desc'))
    FROM metno_forecast_load
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY ALL
), at_points AS (
    SELECT 'owm' AS provider, * FROM owm_hourly_conform
    UNION ALL BY NAME SELECT 'owm' AS provider, * FROM owm_daily_conform
    UNION ALL BY NAME SELECT * FROM metno_steps
), zoned AS (
    SELECT *, lat || '_' || lon AS place FROM at_points LEFT JOIN point_zones USING (lon, lat)
    UNION ALL BY NAME
    SELECT *, 'nws' AS provider, geometry_json AS place
    FROM nws_forecast_conform JOIN nws_corners USING (geometry_json) LEFT JOIN point_zones USING (lon, lat)
    UNION ALL BY NAME
    SELECT *, 'kma' AS provider, nx || '_' || ny AS place
    FROM (SELECT * EXCLUDE (zone_id) FROM kma_forecast_conform)
    LEFT JOIN zone_grids ON nx BETWEEN nx_min AND nx_max AND ny BETWEEN ny_min AND ny_max
)
SELECT provider, place, zone_id, (SELECT min(service_id) FROM services WHERE service_name = provider) AS service_id,
       issued_at, target_start, target_finish, precipitation_mm, main_desc, sub_desc, temp_c, wind_speed_ms,
       wind_dir_deg, precipitation_prob, uv_index, NULL::VARCHAR AS extra_conditions, lead_hours
FROM zoned
