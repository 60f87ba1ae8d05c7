-- uses: distinct_forecasts
SELECT service_id, place_id, target_start, target_finish, issued_at, lead_hours,
       count(DISTINCT issued_at) OVER series AS issues,
       zone_id, temp_c, precipitation_mm, precipitation_prob, wind_speed_ms
FROM distinct_forecasts
WHERE lead_hours >= 24
WINDOW series AS (PARTITION BY service_id, place_id, target_start, target_finish)
QUALIFY row_number() OVER (
    series ORDER BY issued_at DESC, temp_c DESC, precipitation_mm DESC, precipitation_prob DESC, wind_speed_ms DESC,
                    zone_id DESC
) = 1
