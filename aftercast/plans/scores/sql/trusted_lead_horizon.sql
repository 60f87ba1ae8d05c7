-- uses: temperature_errors
WITH bands AS (
    SELECT service_id, zone_id, lead_hours // 6 * 6 AS band, avg(abs(temp_error)) AS mae
    FROM temperature_errors
    GROUP BY ALL
    HAVING count(*) >= 10
), series AS (
    SELECT service_id, zone_id, list(band) AS counted,
           min(band) FILTER (round(mae, 6) > 2) AS first_failing_hr,
           arg_min(mae, band) FILTER (round(mae, 6) > 2) AS failing_mae
    FROM bands
    GROUP BY ALL
)
SELECT service_id, zone_id, len(counted) AS bands, first_failing_hr, failing_mae,
       coalesce(6 + list_max([band FOR band IN counted IF (band >= first_failing_hr) IS NOT TRUE]), 0)
           AS trusted_until_hr
FROM series
