-- uses: distinct_forecasts, interval_means
WITH counted AS (
    SELECT service_id, target_day,
           CASE WHEN issued_at IS NULL THEN 'no_issue_time' WHEN zone_id IS NULL THEN 'no_zone'
                WHEN target_finish <= target_start THEN 'empty_interval'
                WHEN issued_at > target_start THEN 'issued_late'
                WHEN reports IS NULL THEN 'unobserved' ELSE 'verified' END AS status,
           count(*) AS forecast_count, count(DISTINCT place_id) AS places
    FROM distinct_forecasts LEFT JOIN interval_means USING (zone_id, target_start, target_finish)
    GROUP BY ALL
)
SELECT *, forecast_count / sum(forecast_count) OVER (PARTITION BY service_id, target_day) AS share FROM counted
