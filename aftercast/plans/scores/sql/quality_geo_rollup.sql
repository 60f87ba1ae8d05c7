-- uses: temperature_errors
SELECT service_id,
       CASE WHEN grouping(continent) = 1 THEN 'world' WHEN grouping(country) = 1 THEN 'continent'
            WHEN grouping(zone_id) = 1 THEN 'country' ELSE 'zone' END AS geo_level,
       continent, country, zone_id, count(*) AS errors, count(DISTINCT zone_id) AS zone_count,
       avg(temp_error) AS bias, avg(abs(temp_error)) AS mae
FROM temperature_errors LEFT JOIN zones USING (zone_id)
GROUP BY service_id, ROLLUP (continent, country, zone_id)
