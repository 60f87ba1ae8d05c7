-- uses: rain_cases
-- The rank-sum form of the area, with tied probabilities sharing their mean rank.
WITH ranked AS (
    SELECT service_id, lead_day, wet, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM rain_cases
    WINDOW rising AS (PARTITION BY service_id, lead_day ORDER BY precipitation_prob)
)
SELECT service_id, lead_day, sum(wet)::BIGINT AS wet_cases, count(*) - wet_cases AS dry_cases,
       (sum(wet * mean_rank) - wet_cases * (wet_cases + 1) / 2) / nullif(wet_cases * dry_cases, 0) AS roc_area
FROM ranked
GROUP BY service_id, lead_day
