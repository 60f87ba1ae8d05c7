-- uses: amount_errors
WITH criteria (measure, tolerance, weight) AS (
    VALUES ('temp_c', 2, 0.5), ('wind_speed_ms', 1.5, 0.2), ('precipitation_mm', 0.5, 0.3)
), counted AS (
    SELECT service_id, measure, weight, count(*) AS pairs, count(*) FILTER (round(abs(miss), 6) <= tolerance) AS hits
    FROM amount_errors JOIN criteria USING (measure)
    GROUP BY ALL
)
SELECT service_id, measure AS metric, pairs, hits, hits / pairs AS score FROM counted
UNION ALL
SELECT service_id, 'overall', sum(pairs)::BIGINT, sum(hits)::BIGINT, sum(weight * hits / pairs) / sum(weight)
FROM counted
GROUP BY service_id
