WITH station_hours AS (
    SELECT station_id, if(min(temp_c) = max(temp_c), min(temp_c), NULL) AS steady,
           min(observed_at)::TIMESTAMP AS first_seen, max(observed_at)::TIMESTAMP AS last_seen
    FROM observations
    WHERE station_id IS NOT NULL AND temp_c IS NOT NULL
    GROUP BY station_id, date_trunc('hour', observed_at)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY first_seen)
                  - row_number() OVER (PARTITION BY station_id, steady ORDER BY first_seen) AS run
    FROM station_hours
)
SELECT station_id, steady AS temp_c, min(first_seen) AS first_seen, max(last_seen) AS last_seen,
       count(*) AS report_hours
FROM runs
WHERE steady IS NOT NULL
GROUP BY station_id, steady, run
HAVING count(*) >= 6
