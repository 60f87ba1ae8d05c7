-- uses: kma_observed_items
SELECT nx, ny, observed_at,
       max(number) FILTER (category = 'T1H') AS temp_c,
       max(number) FILTER (category = 'RN1') AS precipitation_mm,
       max(number) FILTER (category = 'REH') AS humidity_pct,
       max(number) FILTER (category = 'WSD') AS wind_speed_ms,
       max(number) FILTER (category = 'VEC') AS wind_dir_deg,
       max(number) FILTER (category = 'UUU') AS ew_wind_ms,
       max(number) FILTER (category = 'VVV') AS ns_wind_ms,
       max(number) FILTER (category = 'PTY') AS precipitation_code,
       count(DISTINCT file_path) AS files
FROM kma_observed_items
GROUP BY ALL
