-- uses: kma_values
-- The wide rows of the stored raw rows and, apart from them, of the newly landed ones.
SELECT base_timestamp, fcst_timestamp, nx, ny,
       max(whole) FILTER (category = 'T1H') AS temp_c,
       max(fcst_value) FILTER (category = 'RN1') AS precipitation_mm,
       max(whole) FILTER (category = 'SKY') AS sky_code,
       max(number) FILTER (category = 'UUU') AS ew_wind_ms,
       max(number) FILTER (category = 'VVV') AS ns_wind_ms,
       max(whole) FILTER (category = 'REH') AS humidity_pct,
       max(whole) FILTER (category = 'PTY') AS precipitation_code,
       max(whole) FILTER (category = 'LGT') AS lightning_code,
       max(whole) FILTER (category = 'VEC') AS wind_dir_deg,
       max(whole) FILTER (category = 'WSD') AS wind_speed_ms,
       origin
FROM kma_values
GROUP BY ALL
