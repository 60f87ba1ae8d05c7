-- uses: distinct_reports
WITH station_hours AS (
    SELECT zone_id, date_trunc('hour', observed_at) AS hour_start, station_id, avg(temp_c) AS station_temp_c
    FROM distinct_reports
    WHERE station_id IS NOT NULL AND zone_id IS NOT NULL AND temp_c IS NOT NULL
    GROUP BY ALL
)
SELECT zone_id, hour_start, station_id, count(*) OVER peers AS stations, station_temp_c,
       median(station_temp_c) OVER peers AS zone_median, station_temp_c - zone_median AS deviation
FROM station_hours
WINDOW peers AS (PARTITION BY zone_id, hour_start)
QUALIFY stations >= 3 AND round(abs(deviation), 6) > 3
