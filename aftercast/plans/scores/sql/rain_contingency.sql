-- uses: paired_forecasts
WITH amounts AS (
    SELECT service_id, round(precipitation_mm, 6) AS stated, round(obs_precipitation_mm, 6) AS fell,
           unnest([0.1, 1, 4])::DOUBLE AS threshold_mm
    FROM paired_forecasts
    WHERE precipitation_mm IS NOT NULL AND obs_precipitation_mm IS NOT NULL
), counted AS (
    SELECT service_id, threshold_mm,
           count(*) FILTER (stated >= threshold_mm AND fell >= threshold_mm) AS hits,
           count(*) FILTER (stated < threshold_mm AND fell >= threshold_mm) AS misses,
           count(*) FILTER (stated >= threshold_mm AND fell < threshold_mm) AS false_alarms,
           count(*) FILTER (stated < threshold_mm AND fell < threshold_mm) AS correct_negatives,
           (hits + misses) * (hits + false_alarms) / count(*) AS chance
    FROM amounts
    GROUP BY service_id, threshold_mm
)
SELECT * EXCLUDE (chance), hits / nullif(hits + misses, 0) AS pod, false_alarms / nullif(hits + false_alarms, 0) AS far,
       hits / nullif(hits + misses + false_alarms, 0) AS csi,
       (hits - chance) / nullif(hits + misses + false_alarms - chance, 0) AS ets
FROM counted
