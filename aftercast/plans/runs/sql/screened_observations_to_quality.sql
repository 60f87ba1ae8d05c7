-- uses: temperature_errors
WITH standing AS (
    SELECT *, date_trunc('hour', observed_at) AS hour_start FROM observations WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, observed_at ORDER BY received_at DESC, temp_c DESC NULLS LAST, zone_id DESC NULLS LAST
    ) = 1
), candidates AS (
    SELECT * FROM standing WHERE zone_id IS NOT NULL AND temp_c IS NOT NULL
), trusted AS (
    SELECT zone_id, hour_start, station_id
    FROM (SELECT zone_id, hour_start, station_id, avg(temp_c) AS mean FROM candidates GROUP BY ALL)
    WINDOW peers AS (PARTITION BY zone_id, hour_start)
    QUALIFY count(*) OVER peers < 3 OR round(abs(mean - median(mean) OVER peers), 6) <= 3
), clean_means AS (
    SELECT zone_id, target_start, target_finish, avg(temp_c) AS clean_temp_c
    FROM (SELECT DISTINCT zone_id, target_start, target_finish FROM temperature_errors)
    JOIN candidates USING (zone_id) JOIN trusted USING (zone_id, hour_start, station_id)
    WHERE observed_at >= target_start AND observed_at < target_finish
    GROUP BY ALL
)
SELECT service_id, zone_id, count(*) AS errors, avg(abs(temp_error)) AS mae,
       count(clean_temp_c) AS clean_errors, avg(abs(temp_c - clean_temp_c)) AS clean_mae
FROM temperature_errors LEFT JOIN clean_means USING (zone_id, target_start, target_finish)
GROUP BY ALL
