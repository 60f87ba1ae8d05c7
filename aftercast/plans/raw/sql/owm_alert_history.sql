WITH sightings AS (
    SELECT lat, lon, to_timestamp(current_dt)::TIMESTAMP AS seen_at, unnest(alerts) AS alert
    FROM raw_owm
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND current_dt IS NOT NULL
), alerts AS (
    SELECT lat, lon, alert.sender_name, alert.event, to_timestamp(alert.start_dt)::TIMESTAMP AS starts_at,
           to_timestamp(first(alert.end_dt ORDER BY seen_at DESC, alert.end_dt DESC NULLS LAST))::TIMESTAMP AS ends_at,
           min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(DISTINCT seen_at) AS responses,
           list_sort(list_distinct(flatten(list(alert.tags)))) AS tags
    FROM sightings
    GROUP BY ALL
)
SELECT *, floor(epoch(starts_at - first_seen) / 60)::BIGINT AS notice_minutes FROM alerts
