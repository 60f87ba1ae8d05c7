-- Every nws period that has a place, an update and a start, in standard units.
WITH entries AS (
    SELECT geometry_json, update_time, unnest(periods, recursive := true) FROM raw_nws
)
SELECT geometry_json, update_time::TIMESTAMP AS issued_at,
       start_time::TIMESTAMP AS target_start, end_time::TIMESTAMP AS target_finish,
       CASE temperature_unit WHEN 'C' THEN temperature WHEN 'F' THEN (temperature - 32) * 5 / 9 END AS temp_c,
       regexp_extract(wind_speed, '^(\d+)(?: to (\d+))? (km/h|mph)$', ['low', 'high', 'unit']) AS wind,
       list_avg([try_cast(wind['low'] AS DOUBLE), try_cast(wind['high'] AS DOUBLE)]) AS speed,
       CASE WHEN wind_speed = 'calm' THEN 0 WHEN wind['unit'] = 'mph' THEN speed * 0.44704 ELSE speed / 3.6 END
           AS wind_speed_ms,
       (list_position(string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' '), wind_direction) - 1)
           * 22.5::DOUBLE AS wind_dir_deg,
       short_forecast AS sub_desc
FROM entries
WHERE geometry_json IS NOT NULL AND update_time IS NOT NULL AND start_time IS NOT NULL
