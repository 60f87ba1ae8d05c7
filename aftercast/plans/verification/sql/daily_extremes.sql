WITH responses AS (
    SELECT *, to_timestamp(current_dt + timezone_offset)::DATE AS issue_day
    FROM raw_owm
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND issue_day IS NOT NULL
), observed AS (
    SELECT lat, lon, issue_day AS local_day, count(DISTINCT current_dt) AS readings,
           min(current_temp) AS lowest, max(current_temp) AS highest
    FROM responses
    WHERE current_temp IS NOT NULL
    GROUP BY ALL
), stated AS (
    SELECT DISTINCT lat, lon, current_dt, to_timestamp(entry.dt + timezone_offset)::DATE AS local_day,
           (local_day - issue_day)::INT AS days_ahead, entry.temp.min AS low, entry.temp.max AS high
    FROM (SELECT *, unnest(daily) AS entry FROM responses)
)
SELECT lat, lon, local_day, days_ahead, count(*) AS forecast_count, readings,
       lowest - 273.15 AS observed_min_c, highest - 273.15 AS observed_max_c,
       avg(abs(low - lowest)) AS min_mae, avg(abs(high - highest)) AS max_mae
FROM stated JOIN observed USING (lat, lon, local_day)
WHERE days_ahead >= 0 AND low IS NOT NULL AND high IS NOT NULL
GROUP BY ALL
