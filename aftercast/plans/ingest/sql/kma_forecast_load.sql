-- uses: kma_items
SELECT file_path, item_index, category, fcst_value, nx, ny, base_timestamp, fcst_timestamp,
       year(fcst_timestamp)::INT AS fcst_year
FROM kma_items
WHERE folder = 'kma/ultrashort/' AND (first_bad_index IS NULL OR item_index < first_bad_index)
