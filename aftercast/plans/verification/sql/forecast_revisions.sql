WITH issues AS (
    SELECT service_id, place_id, target_start, target_finish, issued_at, max(temp_c) AS temp_c
    FROM forecasts
    WHERE temp_c IS NOT NULL AND issued_at <= target_start
    GROUP BY ALL
), changes AS (
    SELECT *, temp_c - lag(temp_c) OVER series AS revision,
           lag(temp_c) OVER series - lag(temp_c, 2) OVER series AS previous_revision
    FROM issues
    WINDOW series AS (PARTITION BY service_id, place_id, target_start, target_finish ORDER BY issued_at)
)
SELECT service_id, place_id, count(DISTINCT (target_start, target_finish)) AS series, count(*) AS revisions,
       count(*) FILTER (sign(revision) * sign(previous_revision) = -1) AS reversals,
       avg(abs(revision)) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision
FROM changes
WHERE revision IS NOT NULL
GROUP BY ALL
