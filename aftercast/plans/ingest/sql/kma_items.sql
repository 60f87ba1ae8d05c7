-- uses: landed_documents
-- Every item of every kma file, good or bad, with the position of the file's first bad forecast item.
WITH lists AS (
    SELECT file_path, folder, landed_at, json_extract(doc, '$.response.body.items.item[*]') AS items
    FROM landed_documents
    WHERE folder LIKE 'kma/%' AND json_type(doc, '$.response.body.items.item') = 'ARRAY'
), entries AS (
    SELECT file_path, folder, landed_at, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS item_index
    FROM lists
), typed AS (
    SELECT *, item ->> 'category' AS category, item ->> 'fcstValue' AS fcst_value, item ->> 'obsrValue' AS obsr_value,
           try_cast(regexp_extract(item ->> 'nx', '^ *[+-]?\d+ *$') AS BIGINT) AS nx,
           try_cast(regexp_extract(item ->> 'ny', '^ *[+-]?\d+ *$') AS BIGINT) AS ny,
           try_strptime(regexp_extract((item ->> 'baseDate') || (item ->> 'baseTime'), '^\d{12}$'), '%Y%m%d%H%M')
               - INTERVAL 9 HOUR AS base_timestamp,
           try_strptime(regexp_extract((item ->> 'fcstDate') || (item ->> 'fcstTime'), '^\d{12}$'), '%Y%m%d%H%M')
               - INTERVAL 9 HOUR AS fcst_timestamp
    FROM entries
)
SELECT *, min(item_index) FILTER (base_timestamp IS NULL OR fcst_timestamp IS NULL) OVER (PARTITION BY file_path)
              AS first_bad_index
FROM typed
