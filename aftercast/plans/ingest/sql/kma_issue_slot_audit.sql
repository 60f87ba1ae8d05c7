-- uses: landed_documents, kma_items, landing_name_catalog
WITH requests AS (
    SELECT file_path, date_trunc('hour', captured_at) AS requested_slot,
           strftime(requested_slot + INTERVAL 9 HOUR, '%Y%m%d') AS base_date,
           strftime(requested_slot + INTERVAL 9 HOUR, '%H00') AS base_time,
           try_cast(split_part(place, '_', 1) AS BIGINT) AS asked_nx,
           try_cast(split_part(place, '_', 2) AS BIGINT) AS asked_ny,
           try_cast(regexp_extract(doc ->> '$.response.body.totalCount', '^ *[+-]?\d+ *$') AS BIGINT) AS total_count
    FROM landing_name_catalog JOIN landed_documents USING (file_path)
    WHERE layout = 'kma_usfc' AND provider = 'kma'
)
SELECT file_path, requested_slot, base_date, base_time, count(*) AS item_count,
       count(*) FILTER (((item ->> 'baseDate') = base_date AND (item ->> 'baseTime') = base_time) IS NOT TRUE)
           AS off_slot_items,
       count(*) FILTER ((nx = asked_nx AND ny = asked_ny) IS NOT TRUE) AS off_cell_items,
       total_count, (total_count > count(*)) IS TRUE AS truncated
FROM requests JOIN kma_items USING (file_path)
GROUP BY file_path, requested_slot, base_date, base_time, total_count
