-- uses: located_reports, point_zones
WITH positions AS (
    SELECT station_id, lon, lat, min(observed_at) AS first_seen, max(observed_at) AS last_seen
    FROM located_reports
    WHERE station_id IS NOT NULL AND lon IS NOT NULL
    GROUP BY ALL
)
SELECT station_id, lon, lat, zone_id, continent, country, first_seen, last_seen
FROM positions LEFT JOIN point_zones USING (lon, lat) LEFT JOIN zones USING (zone_id)
