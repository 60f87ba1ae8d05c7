-- uses: landed_documents, kma_items, mistyped_files
-- Each pending kma, nws and owm file with the first reason, if any, why it is invalid.
SELECT file_path, provider, folder, file_name, landed_at, strlen(body) AS body_bytes,
       CASE WHEN doc IS NULL THEN 'not_json'
            WHEN CASE provider
                     WHEN 'kma' THEN json_type(doc, '$.response.body.items.item') = 'ARRAY'
                     WHEN 'nws' THEN json_type(doc, '$.properties') = 'OBJECT'
                         AND json_type(doc, '$.geometry') = 'OBJECT'
                     ELSE json_type(doc, '$.current') = 'OBJECT' AND json_type(doc, '$.hourly') = 'ARRAY'
                 END IS NOT TRUE THEN 'missing_key'
            WHEN file_path IN (SELECT file_path FROM kma_items WHERE first_bad_index IS NOT NULL) THEN 'bad_item'
            WHEN file_path IN (SELECT file_path FROM mistyped_files) THEN 'bad_type'
       END AS reason
FROM landed_documents
WHERE provider IS NOT NULL
