-- uses: paired_forecasts
-- The pairs that have both temperatures, with forecast minus observed.
SELECT *, temp_c - obs_temp_c AS temp_error FROM paired_forecasts WHERE temp_error IS NOT NULL
