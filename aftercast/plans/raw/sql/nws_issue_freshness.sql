WITH responses AS (
    SELECT geometry_json, update_time::TIMESTAMP AS update_time, generated_at::TIMESTAMP AS generated_at, periods,
           regexp_extract(valid_times, '^([^/]+(?:Z|[+-]\d\d:\d\d))/P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?)?$',
                          ['start', 'd', 'h', 'm']) AS validity,
           try_cast(validity['start'] AS TIMESTAMPTZ)::TIMESTAMP AS valid_from,
           valid_from + to_minutes(('0' || validity['d'])::BIGINT * 1440 + ('0' || validity['h'])::BIGINT * 60
                                   + ('0' || validity['m'])::BIGINT) AS valid_to
    FROM raw_nws
    WHERE geometry_json IS NOT NULL AND update_time IS NOT NULL
), updates AS (
    SELECT geometry_json, update_time, count(DISTINCT generated_at) AS responses, max(generated_at) AS last_served,
           min(valid_from) AS valid_from, max(valid_to) AS valid_to,
           list_distinct(flatten(list([entry.start_time FOR entry IN periods]))) AS starts
    FROM responses
    GROUP BY ALL
)
SELECT geometry_json, update_time, responses, floor(epoch(last_served - update_time) / 60)::BIGINT AS max_age_minutes,
       lag(update_time) OVER (PARTITION BY geometry_json ORDER BY update_time) AS previous_update,
       valid_from, valid_to, len([moment FOR moment IN starts IF moment >= valid_to]) AS periods_beyond
FROM updates
