-- uses: located_reports, metno_forecast_load, nws_corners, zone_edges
-- The zones that contain each station position, owm or metno point and first corner of an nws cell, by ray casting.
WITH points AS (
    SELECT lon, lat FROM located_reports UNION SELECT lon, lat FROM raw_owm
    UNION SELECT lon, lat FROM metno_forecast_load UNION SELECT lon, lat FROM nws_corners
), rings AS (
    SELECT lon, lat, zone_id, polygon, ring,
           count(*) FILTER ((y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1
               AS inside,
           bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1) AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
               AS on_border
    FROM points JOIN zone_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
)
SELECT DISTINCT lon, lat, zone_id
FROM rings
GROUP BY lon, lat, zone_id, polygon
HAVING bool_or(ring = 1 AND (inside OR on_border)) AND NOT bool_or(ring > 1 AND inside AND NOT on_border)
