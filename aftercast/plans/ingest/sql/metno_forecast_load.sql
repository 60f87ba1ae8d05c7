-- uses: landed_documents
WITH responses AS (
    SELECT file_path,
           try_cast(doc ->> '$.geometry.coordinates[1]' AS DOUBLE) AS lat,
           try_cast(doc ->> '$.geometry.coordinates[0]' AS DOUBLE) AS lon,
           try_cast(doc ->> '$.properties.meta.updated_at' AS TIMESTAMPTZ)::TIMESTAMP AS issued_at,
           json_extract(doc, '$.properties.timeseries[*]') AS steps
    FROM landed_documents
    WHERE folder = 'metno/hourly/' AND json_type(doc, '$.properties.timeseries') = 'ARRAY'
), entries AS (
    SELECT * EXCLUDE (steps), unnest(steps) AS step, (generate_subscripts(steps, 1) - 1)::INT AS step_index
    FROM responses
), periods AS (
    SELECT *, try_cast(step ->> 'time' AS TIMESTAMPTZ)::TIMESTAMP AS target_start,
           CASE WHEN json_type(step, '$.data.next_1_hours') = 'OBJECT' THEN 1
                WHEN json_type(step, '$.data.next_6_hours') = 'OBJECT' THEN 6 END AS span,
           json_extract(step, '$.data.next_' || span || '_hours') AS outlook
    FROM entries
)
SELECT file_path, step_index, lat, lon, issued_at, target_start, target_start + to_hours(span) AS target_finish,
       floor(epoch(target_start - issued_at) / 3600)::BIGINT AS lead_hours,
       try_cast(step ->> '$.data.instant.details.air_temperature' AS DOUBLE) AS temp_c,
       try_cast(step ->> '$.data.instant.details.wind_speed' AS DOUBLE) AS wind_speed_ms,
       try_cast(step ->> '$.data.instant.details.wind_from_direction' AS DOUBLE) AS wind_dir_deg,
       try_cast(outlook ->> '$.details.precipitation_amount' AS DOUBLE) / span AS precipitation_mm,
       try_cast(outlook ->> '$.details.probability_of_precipitation' AS DOUBLE) / 100 AS precipitation_prob,
       outlook ->> '$.summary.symbol_code' AS sub_desc
FROM periods
WHERE issued_at IS NOT NULL AND target_start IS NOT NULL AND span IS NOT NULL
