-- uses: file_faults, kma_forecast_load
SELECT file_path, provider, reason, if(provider = 'kma', count(item_index), (reason IS NULL)::BIGINT) AS rows_loaded
FROM file_faults LEFT JOIN kma_forecast_load USING (file_path)
GROUP BY file_path, provider, reason
