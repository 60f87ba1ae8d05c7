-- uses: kma_values
SELECT base_timestamp, fcst_timestamp, nx, ny, category, count(*) AS row_count,
       list_sort(list_distinct(list(fcst_value))) AS fcst_values, max(number) - min(number) AS spread
FROM kma_values
WHERE origin = 'stored' AND COLUMNS(['base_timestamp', 'fcst_timestamp', 'nx', 'ny', 'category']) IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT fcst_value) > 1
