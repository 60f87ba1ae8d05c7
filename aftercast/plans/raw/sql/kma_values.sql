-- uses: kma_forecast_load
-- The raw kma rows, stored and newly landed, with each value as an integer and as a decimal where it is one.
WITH sources AS (
    SELECT 'stored' AS origin, category, fcst_value, nx, ny,
           base_timestamp::TIMESTAMP AS base_timestamp, fcst_timestamp::TIMESTAMP AS fcst_timestamp
    FROM raw_kma
    UNION ALL
    SELECT 'new', category, fcst_value, nx, ny, base_timestamp, fcst_timestamp FROM kma_forecast_load
)
SELECT *, try_cast(regexp_extract(fcst_value, '^ *[+-]?\d+ *$') AS BIGINT) AS whole,
       try_cast(regexp_extract(fcst_value, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS parsed,
       CASE WHEN isfinite(parsed) THEN parsed END AS number
FROM sources
