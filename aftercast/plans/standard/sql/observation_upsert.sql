SELECT station_id, observed_at::TIMESTAMP AS observed_at, received_at::TIMESTAMP AS received_at,
       (min(received_at) OVER (PARTITION BY station_id, observed_at))::TIMESTAMP AS first_received_at,
       zone_id, service_id, precipitation_mm, main_desc, sub_desc, temp_c, wind_speed_ms, wind_dir_deg,
       precipitation_prob, uv_index, extra_conditions
FROM observations
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, observed_at
    ORDER BY received_at DESC, temp_c DESC, precipitation_mm DESC, wind_speed_ms DESC, wind_dir_deg DESC, uv_index DESC,
             precipitation_prob DESC, main_desc DESC, sub_desc DESC, extra_conditions DESC,
             zone_id DESC, service_id DESC
) = 1
