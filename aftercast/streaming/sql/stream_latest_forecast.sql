-- uses: distinct_forecasts
SELECT service_id, place_id, target_start, target_finish, issued_at, min(issued_at) OVER series AS first_issued_at,
       zone_id, temp_c, precipitation_mm, precipitation_prob, wind_speed_ms, main_desc
FROM distinct_forecasts
WHERE issued_at IS NOT NULL
WINDOW series AS (PARTITION BY service_id, place_id, target_start, target_finish)
QUALIFY row_number() OVER (
    series ORDER BY issued_at DESC, temp_c DESC, precipitation_mm DESC, precipitation_prob DESC, wind_speed_ms DESC,
                    main_desc DESC, zone_id DESC
) = 1
