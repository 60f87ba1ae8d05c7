-- uses: temperature_errors
WITH RECURSIVE daily AS (
    SELECT service_id, zone_id, target_day, avg(temp_error) AS day_bias,
           row_number() OVER (PARTITION BY service_id, zone_id ORDER BY target_day) AS step
    FROM temperature_errors
    GROUP BY service_id, zone_id, target_day
), corrections (service_id, zone_id, step, correction) AS (
    SELECT service_id, zone_id, step, 0::DOUBLE FROM daily WHERE step = 1
    UNION ALL
    SELECT service_id, zone_id, step + 1, 0.8 * correction + 0.2 * day_bias
    FROM corrections JOIN daily USING (service_id, zone_id, step)
)
SELECT service_id, zone_id, target_day, count(*) AS errors, day_bias, correction,
       avg(abs(temp_error)) AS raw_mae, avg(abs(temp_error - correction)) AS corrected_mae
FROM temperature_errors JOIN daily USING (service_id, zone_id, target_day)
JOIN corrections USING (service_id, zone_id, step)
GROUP BY ALL
