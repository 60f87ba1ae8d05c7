-- uses: located_reports, distinct_reports, owm_hours
WITH points AS (
    SELECT DISTINCT lat, lon FROM raw_owm WHERE lat IS NOT NULL AND lon IS NOT NULL
), sites AS (
    SELECT DISTINCT station_id, lat AS site_lat, lon AS site_lon FROM located_reports WHERE station_id IS NOT NULL
), distances AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(site_lat - lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(site_lat)) * sin(radians(site_lon - lon) / 2) ** 2))) AS distance_km
    FROM points JOIN sites ON abs(site_lat - lat) < 1
), nearest_stations AS (
    SELECT lat, lon, station_id, distance_km
    FROM distances
    WHERE distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, station_id) = 1
), misses AS (
    SELECT lat, lon, kelvin - 273.15 - avg(temp_c) AS temp_error
    FROM (SELECT DISTINCT lat, lon, issued_at, target_start, entry.temp AS kelvin FROM owm_hours)
    JOIN nearest_stations USING (lat, lon) JOIN distinct_reports USING (station_id)
    WHERE issued_at <= target_start AND observed_at >= target_start AND observed_at < target_start + INTERVAL 1 HOUR
    GROUP BY lat, lon, issued_at, target_start, kelvin
)
SELECT lat, lon, station_id, distance_km,
       count(temp_error) AS errors, avg(temp_error) AS bias, avg(abs(temp_error)) AS mae
FROM points LEFT JOIN nearest_stations USING (lat, lon) LEFT JOIN misses USING (lat, lon)
GROUP BY ALL
