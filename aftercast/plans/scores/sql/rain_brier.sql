-- uses: rain_cases
WITH rated AS (
    SELECT *, avg(wet) OVER (PARTITION BY service_id, precipitation_prob) AS group_rate,
           avg(wet) OVER (PARTITION BY service_id) AS service_rate
    FROM rain_cases
)
SELECT service_id, count(*) AS cases, avg(wet) AS base_rate, avg((precipitation_prob - wet) ** 2) AS brier,
       avg((precipitation_prob - group_rate) ** 2) AS reliability, avg((group_rate - service_rate) ** 2) AS resolution,
       base_rate * (1 - base_rate) AS uncertainty, 1 - brier / nullif(uncertainty, 0) AS skill
FROM rated
GROUP BY service_id
