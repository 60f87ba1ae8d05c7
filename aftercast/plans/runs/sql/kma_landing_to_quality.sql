-- uses: kma_values, kma_observed_items
WITH stated AS (
    SELECT nx, ny, category, base_timestamp, fcst_timestamp, max(number) AS forecast
    FROM kma_values
    WHERE origin = 'new' AND category IN ('T1H', 'RN1', 'REH', 'WSD') AND number IS NOT NULL
    GROUP BY ALL
), measured AS (
    SELECT nx, ny, category, observed_at AS fcst_timestamp, max(number) AS observed
    FROM kma_observed_items
    WHERE number IS NOT NULL
    GROUP BY ALL
)
SELECT category, floor(epoch(fcst_timestamp - base_timestamp) / 3600)::BIGINT AS forecast_before_hr,
       count(*) AS pairs, avg(forecast - observed) AS bias, avg(abs(forecast - observed)) AS mae
FROM stated JOIN measured USING (nx, ny, category, fcst_timestamp)
WHERE base_timestamp <= fcst_timestamp
GROUP BY ALL
