-- uses: rain_cases
-- The isotonic fit at a point is the largest, over stretches starting at or before it, of their least mean.
WITH points AS (
    SELECT service_id, precipitation_prob, count(*) AS cases, sum(wet) AS hits,
           sum(count(*)) OVER rising AS cases_so_far, sum(sum(wet)) OVER rising AS hits_so_far
    FROM rain_cases
    WHERE target_finish <= TIMESTAMP '2022-01-01'
    GROUP BY service_id, precipitation_prob
    WINDOW rising AS (PARTITION BY service_id ORDER BY precipitation_prob)
), stretches AS (
    SELECT service_id, high.precipitation_prob, high.cases, high.hits,
           min((high.hits_so_far - low.hits_so_far + low.hits) / (high.cases_so_far - low.cases_so_far + low.cases))
               OVER (PARTITION BY service_id, low.precipitation_prob ORDER BY high.precipitation_prob DESC)
               AS least_mean
    FROM points AS low JOIN points AS high USING (service_id)
    WHERE low.precipitation_prob <= high.precipitation_prob
)
SELECT service_id, precipitation_prob, cases, hits / cases AS wet_share, max(least_mean) AS calibrated_prob
FROM stretches
GROUP BY ALL
