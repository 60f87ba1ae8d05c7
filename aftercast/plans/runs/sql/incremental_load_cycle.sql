-- uses: stream_landing_ingest, kma_forecast_load
WITH days AS (
    SELECT landed_at::DATE AS run_day, count(*) AS new_files,
           sum(if(provider = 'kma', rows_loaded, 0))::BIGINT AS kma_rows,
           sum(if(provider = 'nws', rows_loaded, 0))::BIGINT AS nws_rows,
           sum(if(provider = 'owm', rows_loaded, 0))::BIGINT AS owm_rows
    FROM stream_landing_ingest JOIN landing_files USING (file_path)
    GROUP BY ALL
), wide_keys AS (
    SELECT landed_at::DATE AS landed_day, (base_timestamp, fcst_timestamp, nx, ny) AS wide_key
    FROM kma_forecast_load JOIN landing_files USING (file_path)
    UNION
    SELECT '-infinity'::DATE, (base_timestamp::TIMESTAMP, fcst_timestamp::TIMESTAMP, nx, ny) FROM raw_kma
)
SELECT *, (SELECT count(*) FROM wide_keys WHERE landed_day = run_day) AS wide_touched,
       (SELECT count(DISTINCT wide_key) FROM wide_keys WHERE landed_day <= run_day) AS wide_rows
FROM days
