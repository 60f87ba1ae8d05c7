-- uses: temperature_errors
WITH towns AS (
    SELECT DISTINCT zone_id, country, city.level1, city.level2 FROM (SELECT *, unnest(cities) AS city FROM zones)
)
SELECT country, level1, level2, service_id, count(*) AS errors, count(DISTINCT zone_id) AS zone_count,
       avg(temp_error) AS bias, avg(abs(temp_error)) AS mae
FROM temperature_errors JOIN towns USING (zone_id)
WHERE level2 IS NOT NULL
GROUP BY ALL
