-- uses: temperature_errors
-- Each service's latest temperature in each observed case that has at least two services.
WITH latest AS (
    SELECT zone_id, target_day, service_id, temp_c, obs_temp_c,
           dense_rank() OVER (ORDER BY zone_id, place_id, target_start, target_finish) AS case_id
    FROM temperature_errors
    QUALIFY row_number() OVER (PARTITION BY zone_id, place_id, target_start, target_finish, service_id
                               ORDER BY issued_at DESC, temp_c DESC) = 1
)
SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY case_id) >= 2
