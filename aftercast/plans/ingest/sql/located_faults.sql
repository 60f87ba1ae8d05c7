-- uses: landed_documents, kma_items, mistyped_files, file_faults
-- Each fault of a pending file, with its place and the kind of value there.
WITH required (provider, json_path, kind) AS (
    VALUES ('kma', '$.response.body.items.item', 'ARRAY'), ('nws', '$.properties', 'OBJECT'),
           ('nws', '$.geometry', 'OBJECT'), ('owm', '$.current', 'OBJECT'), ('owm', '$.hourly', 'ARRAY')
), places (file_path, reason, json_path, kind) AS (
    SELECT file_path, 'not_json', '$', NULL FROM landed_documents
    UNION ALL
    SELECT file_path, 'missing_key', json_path, coalesce(json_type(doc, json_path), 'ABSENT') AS there
    FROM landed_documents JOIN required USING (provider) WHERE there <> kind
    UNION ALL
    SELECT file_path, 'bad_item', '$.response.body.items.item[' || item_index || ']', json_type(item)
    FROM kma_items WHERE base_timestamp IS NULL OR fcst_timestamp IS NULL
    UNION ALL
    SELECT file_path, 'bad_type', json_path, found FROM mistyped_files
)
SELECT file_path, json_path, provider, reason,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS found
FROM file_faults JOIN places USING (file_path, reason)
