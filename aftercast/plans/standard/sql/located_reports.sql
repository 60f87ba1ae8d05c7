-- Each station report with the position in its GeoJSON Point, if that is readable.
WITH parsed AS (
    SELECT *, (CASE WHEN json_valid(geography_json) THEN geography_json END)::JSON AS spot,
           (spot ->> '$.type') = 'Point'
               AND json_type(spot, '$.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               AND json_type(spot, '$.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS is_point
    FROM observations
)
SELECT * EXCLUDE (spot, is_point) REPLACE (observed_at::TIMESTAMP AS observed_at),
       CASE WHEN is_point THEN try_cast(spot ->> '$.coordinates[0]' AS DOUBLE) END AS lon,
       CASE WHEN is_point THEN try_cast(spot ->> '$.coordinates[1]' AS DOUBLE) END AS lat
FROM parsed
