-- uses: kma_values
WITH cells AS (
    SELECT nx, ny, base_timestamp AS issued_at, fcst_timestamp AS target_start,
           max(number) FILTER (category = 'T1H') AS temp_c,
           max(number) FILTER (category = 'RN1') AS precipitation_mm,
           max(number) FILTER (category = 'WSD') AS wind_speed_ms,
           max(number) FILTER (category = 'VEC') AS wind_dir_deg,
           max(number) FILTER (category = 'PTY') AS fall,
           max(number) FILTER (category = 'SKY') AS sky
    FROM kma_values
    WHERE origin = 'stored' AND COLUMNS(['nx', 'ny', 'base_timestamp', 'fcst_timestamp']) IS NOT NULL
    GROUP BY ALL
)
SELECT nx, ny, issued_at, target_start, target_start + INTERVAL 1 HOUR AS target_finish,
       floor(epoch(target_start - issued_at) / 3600)::BIGINT AS lead_hours,
       (SELECT min(zone_id) FROM zone_grids WHERE nx BETWEEN nx_min AND nx_max AND ny BETWEEN ny_min AND ny_max)
           AS zone_id,
       temp_c, precipitation_mm, wind_speed_ms, wind_dir_deg,
       CASE WHEN fall IN (1, 2) THEN 'Rain' WHEN fall = 3 THEN 'Snow' WHEN fall = 5 THEN 'Drizzle'
            WHEN sky = 1 THEN 'Clear' WHEN sky IN (3, 4) THEN 'Clouds' END AS main_desc
FROM cells
