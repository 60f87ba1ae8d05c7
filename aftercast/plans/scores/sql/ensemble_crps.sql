-- uses: ensemble_members
WITH cases AS (
    SELECT case_id, a.zone_id, a.target_day, count(DISTINCT a.service_id) AS members,
           abs(avg(a.temp_c - a.obs_temp_c)) AS consensus_miss, stddev_pop(a.temp_c) AS spread,
           avg(abs(a.temp_c - a.obs_temp_c)) - avg(abs(a.temp_c - b.temp_c)) / 2 AS crps
    FROM ensemble_members AS a JOIN ensemble_members AS b USING (case_id)
    GROUP BY ALL
)
SELECT zone_id, target_day, count(*) AS cases, avg(members) AS mean_members, avg(consensus_miss) AS consensus_mae,
       avg(spread) AS mean_spread, avg(crps) AS crps
FROM cases
GROUP BY ALL
