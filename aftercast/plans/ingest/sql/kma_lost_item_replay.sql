-- uses: kma_items
SELECT file_path, item_index, first_bad_index, category, fcst_value, nx, ny, base_timestamp, fcst_timestamp
FROM kma_items
WHERE folder IN ('kma/ultrashort/', 'kma/ultrashort/done/')
  AND item_index > first_bad_index AND base_timestamp IS NOT NULL AND fcst_timestamp IS NOT NULL
