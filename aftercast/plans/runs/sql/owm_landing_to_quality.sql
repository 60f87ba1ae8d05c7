-- uses: landed_documents, file_faults
WITH responses AS (
    SELECT doc, try_cast(doc ->> '$.lat' AS DOUBLE) AS lat, try_cast(doc ->> '$.lon' AS DOUBLE) AS lon,
           try_cast(doc ->> '$.current.dt' AS BIGINT) AS current_dt
    FROM landed_documents JOIN file_faults USING (file_path, provider)
    WHERE provider = 'owm' AND reason IS NULL
), readings AS (
    SELECT DISTINCT lat, lon, current_dt AS read_at, (doc ->> '$.current.temp')::DOUBLE AS read_kelvin,
           (doc ->> '$.current.wind_speed')::DOUBLE AS read_wind,
           coalesce((doc ->> '$.current.rain.1h')::DOUBLE, 0) + coalesce((doc ->> '$.current.snow.1h')::DOUBLE, 0)
               AS fall
    FROM responses
), stated AS (
    SELECT DISTINCT lat, lon, current_dt, (entry ->> 'dt')::BIGINT AS dt, (entry ->> 'temp')::DOUBLE AS kelvin,
           (entry ->> 'wind_speed')::DOUBLE AS wind, (entry ->> 'pop')::DOUBLE AS pop
    FROM (SELECT lat, lon, current_dt, unnest(json_extract(doc, '$.hourly[*]')) AS entry FROM responses)
), paired AS (
    SELECT (dt - current_dt) // 3600 AS forecast_before_hr, kelvin - avg(read_kelvin) AS temp_error,
           wind - avg(read_wind) AS wind_error, pop - (max(fall) > 0)::INT AS pop_error
    FROM stated JOIN readings USING (lat, lon)
    WHERE current_dt <= dt AND read_at >= dt AND read_at < dt + 3600
    GROUP BY lat, lon, current_dt, dt, kelvin, wind, pop
)
SELECT forecast_before_hr, count(*) AS pairs, avg(abs(temp_error)) AS temp_mae, avg(abs(wind_error)) AS wind_speed_mae,
       avg(pop_error ** 2) AS brier
FROM paired
GROUP BY ALL
