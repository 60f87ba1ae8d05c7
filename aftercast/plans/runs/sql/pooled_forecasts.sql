-- uses: provider_forecasts
-- All forecasts that the scheduled run scores, in the form of the forecasts table.
SELECT * FROM forecasts
UNION ALL BY NAME
SELECT * EXCLUDE (provider, place, lead_hours), -dense_rank() OVER (ORDER BY provider, place) AS place_id
FROM provider_forecasts
