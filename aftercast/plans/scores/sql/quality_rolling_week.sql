-- uses: temperature_errors
WITH weeks AS (
    SELECT service_id, zone_id, own.target_day,
           count(*) FILTER (own.target_day = past.target_day) AS day_errors,
           avg(abs(temp_error)) FILTER (own.target_day = past.target_day) AS day_mae,
           count(*) FILTER (own.target_day - past.target_day < 7) AS week_errors,
           avg(abs(temp_error)) FILTER (own.target_day - past.target_day < 7) AS week_mae,
           avg(abs(temp_error)) FILTER (own.target_day - past.target_day >= 7) AS prior_week_mae
    FROM (SELECT DISTINCT service_id, zone_id, target_day FROM temperature_errors) AS own
    JOIN temperature_errors AS past USING (service_id, zone_id)
    WHERE own.target_day - past.target_day BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT *, round(week_mae - prior_week_mae, 6) > 0.25 AS worse FROM weeks
