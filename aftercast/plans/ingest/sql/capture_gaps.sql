-- uses: landing_name_catalog
WITH captured AS (
    SELECT DISTINCT replace(layout, '_usfc', '') AS provider, place, date_trunc('hour', captured_at) AS gap_end
    FROM landing_name_catalog
    WHERE layout IN ('kma_usfc', 'nws', 'owm')
)
SELECT provider, place,
       lag(gap_end) OVER (PARTITION BY provider, place ORDER BY gap_end) + INTERVAL 1 HOUR AS gap_start,
       gap_end, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM captured
QUALIFY missing_hours > 0
