-- uses: quality_by_period, quality_by_lead, quality_by_region
SELECT quality_table, period_start, period_end, forecast_before_hr, zone_id, service_id, pairs, precipitation_mm,
       main_desc, sub_desc, temp_c, wind_speed_ms, wind_dir_deg, precipitation_prob, uv_index, extra_conditions
FROM (
    SELECT 'period' AS quality_table, * FROM quality_by_period
    UNION ALL BY NAME SELECT 'lead' AS quality_table, * FROM quality_by_lead
    UNION ALL BY NAME SELECT 'region' AS quality_table, * FROM quality_by_region
)
WHERE period_start < TIMESTAMP '2022-01-01' AND period_end > TIMESTAMP '2021-12-30'
