-- uses: standard_observation_build, kma_observation_load, point_zones
-- All readings that the scheduled run scores against, in the form of the observations table.
SELECT * EXCLUDE (geography_json) FROM located_reports
UNION ALL BY NAME
SELECT * FROM standard_observation_build JOIN point_zones USING (lon, lat) WHERE service_name = 'owm'
UNION ALL BY NAME
SELECT * FROM kma_observation_load JOIN zone_grids ON nx BETWEEN nx_min AND nx_max AND ny BETWEEN ny_min AND ny_max
