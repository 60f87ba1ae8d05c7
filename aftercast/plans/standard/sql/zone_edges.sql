-- Every edge of every ring of every readable zone shape; ring 1 of a polygon is its outline.
WITH shapes AS (
    SELECT zone_id, (CASE WHEN json_valid(geography_json) THEN geography_json END)::JSON AS shape,
           CASE shape ->> '$.type'
               WHEN 'Polygon' THEN [try_cast(shape -> '$.coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(shape -> '$.coordinates' AS DOUBLE[][][][])
           END AS polygons
    FROM zones
), polygons AS (
    SELECT zone_id, generate_subscripts(polygons, 1) AS polygon, unnest(polygons) AS rings FROM shapes
), rings AS (
    SELECT zone_id, polygon, generate_subscripts(rings, 1) AS ring, unnest(rings) AS corners FROM polygons
), edges AS (
    SELECT zone_id, polygon, ring, unnest(corners) AS a, unnest(corners[2:] || corners[:1]) AS b FROM rings
)
SELECT zone_id, polygon, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM edges
