-- Each landed file with its folder, its name and, if it is complete JSON, its document.
SELECT file_path, landed_at::TIMESTAMP AS landed_at, body,
       regexp_replace(file_path, '[^/]*$', '') AS folder,
       regexp_extract(file_path, '[^/]*$') AS file_name,
       CASE folder WHEN 'kma/ultrashort/' THEN 'kma' WHEN 'nws/hourly/' THEN 'nws' WHEN '' THEN 'owm' END AS provider,
       (CASE WHEN json_valid(body) THEN body END)::JSON AS doc
FROM landing_files
