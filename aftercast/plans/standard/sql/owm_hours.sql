-- Every hourly owm entry that has a point, an issue time and a target.
WITH entries AS (
    SELECT lat, lon, current_dt, unnest(hourly) AS entry FROM raw_owm
)
SELECT lat, lon, to_timestamp(current_dt)::TIMESTAMP AS issued_at, to_timestamp(entry.dt)::TIMESTAMP AS target_start,
       entry
FROM entries
WHERE lat IS NOT NULL AND lon IS NOT NULL AND current_dt IS NOT NULL AND entry.dt IS NOT NULL
