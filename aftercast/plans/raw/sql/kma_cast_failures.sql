-- uses: kma_values
SELECT category, fcst_value, count(*) AS row_count,
       count(DISTINCT (nx, ny)) FILTER (nx IS NOT NULL AND ny IS NOT NULL) AS cells,
       min(base_timestamp) AS first_issue, max(base_timestamp) AS last_issue
FROM kma_values
WHERE origin = 'stored' AND fcst_value IS NOT NULL
  AND (category IN ('T1H', 'SKY', 'REH', 'PTY', 'LGT', 'VEC', 'WSD') AND whole IS NULL
       OR category IN ('UUU', 'VVV') AND number IS NULL)
GROUP BY ALL
