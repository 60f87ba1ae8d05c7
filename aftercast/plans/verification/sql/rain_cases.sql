-- uses: paired_forecasts
-- The pairs in which a stated probability of precipitation can be checked.
SELECT * FROM paired_forecasts WHERE precipitation_prob BETWEEN 0 AND 1 AND wet IS NOT NULL
