-- uses: paired_forecasts
WITH counted AS (
    SELECT service_id, lower(trim(main_desc, ' ')) AS forecast_desc, obs_main_desc AS observed_desc, count(*) AS pairs
    FROM paired_forecasts
    WHERE main_desc IS NOT NULL AND obs_main_desc IS NOT NULL
    GROUP BY ALL
)
SELECT *, pairs / sum(pairs) OVER (PARTITION BY service_id, observed_desc) AS share_of_observed,
       pairs / sum(pairs) OVER (PARTITION BY service_id, forecast_desc) AS share_of_forecast
FROM counted
