-- uses: landed_documents
SELECT file_path, provider, strlen(body) AS body_bytes, (json_type(doc) = 'OBJECT') IS TRUE AS is_json,
       CASE provider WHEN 'kma' THEN doc ->> '$.response.header.resultCode' ELSE doc ->> '$.status' END AS error_code,
       landed_at
FROM landed_documents
WHERE provider IN ('kma', 'nws') AND strlen(body) < 1000
