-- uses: temperature_errors
SELECT service_id,
       (row_number() OVER (PARTITION BY service_id
                           ORDER BY round(abs(temp_error), 6) DESC, place_id, issued_at,
                                    target_start, target_finish, zone_id, temp_c))::INT AS miss_rank,
       zone_id, place_id, issued_at, target_start, target_finish, temp_c, obs_temp_c, temp_error, readings, country
FROM temperature_errors LEFT JOIN zones USING (zone_id)
QUALIFY miss_rank <= 20
