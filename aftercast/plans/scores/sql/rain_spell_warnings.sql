-- uses: distinct_forecasts, distinct_reports
WITH wet_hours AS (
    SELECT zone_id, date_trunc('hour', observed_at) AS hour_start, max(precipitation_mm) AS peak_mm
    FROM distinct_reports
    WHERE zone_id IS NOT NULL AND precipitation_mm > 0
    GROUP BY ALL
), spells AS (
    SELECT zone_id, min(hour_start) AS spell_start, max(hour_start) + INTERVAL 1 HOUR AS spell_end,
           count(*) AS wet_hours, max(peak_mm) AS peak_mm
    FROM (SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY zone_id ORDER BY hour_start)) AS run
          FROM wet_hours)
    GROUP BY zone_id, run
)
SELECT spells.*, count(DISTINCT service_id) AS services_covering,
       count(DISTINCT service_id) FILTER (precipitation_prob >= 0.5) AS services_warning,
       max(floor(epoch(spell_start - issued_at) / 3600)::BIGINT) FILTER (precipitation_prob >= 0.5)
           AS earliest_warning_hr
FROM spells LEFT JOIN distinct_forecasts AS stated
  ON stated.zone_id = spells.zone_id AND precipitation_prob IS NOT NULL AND issued_at <= target_start
 AND target_start <= spell_start AND spell_start < target_finish
GROUP BY ALL
