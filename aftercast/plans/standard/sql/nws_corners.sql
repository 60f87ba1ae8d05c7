-- The first corner of each readable nws grid cell.
WITH cells AS (
    SELECT DISTINCT geometry_json, (CASE WHEN json_valid(geometry_json) THEN geometry_json END)::JSON AS shape
    FROM raw_nws
)
SELECT geometry_json,
       try_cast(shape ->> '$.coordinates[0][0][0]' AS DOUBLE) AS lon,
       try_cast(shape ->> '$.coordinates[0][0][1]' AS DOUBLE) AS lat
FROM cells
