-- uses: rain_cases
WITH bins AS (
    SELECT service_id, list_max([k FOR k IN range(10) IF k / 10 <= precipitation_prob])::INT AS prob_bin,
           count(*) AS cases, sum(wet)::BIGINT AS wet_cases, avg(precipitation_prob) AS mean_prob, avg(wet) AS wet_share
    FROM rain_cases
    GROUP BY ALL
)
SELECT *, cases / sum(cases) OVER (PARTITION BY service_id) AS case_share FROM bins
