WITH silences AS (
    SELECT *, epoch(seen_at - lag(seen_at) OVER (PARTITION BY station_id ORDER BY seen_at)) / 60 AS silent_minutes
    FROM (SELECT DISTINCT station_id, observed_at::TIMESTAMP AS seen_at FROM observations WHERE station_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (silent_minutes > 180) OVER (PARTITION BY station_id ORDER BY seen_at) AS outages
    FROM silences
)
SELECT station_id, min(seen_at) AS period_start, max(seen_at) AS period_end, count(*) AS report_times,
       floor(first(silent_minutes ORDER BY seen_at))::BIGINT AS outage_before_minutes
FROM numbered
GROUP BY station_id, outages
