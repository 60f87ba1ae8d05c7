-- uses: distinct_reports
SELECT service_id, observed_at::DATE AS observed_day, count(*) AS reports,
       avg((received_at <= observed_at + INTERVAL 1 HOUR)::INT) AS within_1_hr,
       avg((received_at <= observed_at + INTERVAL 6 HOUR)::INT) AS within_6_hr,
       avg((received_at <= observed_at + INTERVAL 24 HOUR)::INT) AS within_24_hr,
       max(received_at) AS complete_at
FROM distinct_reports
GROUP BY ALL
