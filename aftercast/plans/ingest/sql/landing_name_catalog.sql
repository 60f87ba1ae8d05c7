WITH layouts (layout, pattern, hours_east) AS (
    VALUES
    ('kma_obs', 'kma_obs_()(\d{4}-\d\d-\d\d_\d\d-\d\d)_KST\.json', 9),
    ('kma_usfc', 'kma_usfc_(\d+_\d+)_(\d{4}-\d\d-\d\d_\d\d-\d\d)_KST\.json', 9),
    ('nws', 'nws_hr_fc_(\d+_\d+)_(\d{4}-\d\d-\d\d_\d\d-\d\d)\.json', 0),
    ('metno', 'metno_hr_fc_(-?\d+(?:\.\d+)?_-?\d+(?:\.\d+)?)_(\d{4}-\d\d-\d\d_\d\d-\d\d)\.json', 0),
    ('owm', '(\d\d-\d\d-\d{4}_\d\d-\d\d-\d\d)_(-?\d+(?:\.\d+)?_-?\d+(?:\.\d+)?)\.json', 0)
), fitting AS (
    SELECT file_path, layout, regexp_extract(file_path, '[^/]*$') AS file_name,
           nullif(regexp_replace(file_name, pattern, if(layout = 'owm', '\2', '\1')), '') AS place,
           regexp_replace(file_name, pattern, if(layout = 'owm', '\1', '\2')) AS stamp,
           CASE layout WHEN 'owm' THEN try_strptime(stamp, '%m-%d-%Y_%H-%M-%S')
                       ELSE try_strptime(stamp, '%Y-%m-%d_%H-%M') END - to_hours(hours_east) AS captured_at
    FROM landing_files JOIN layouts ON regexp_full_match(regexp_extract(file_path, '[^/]*$'), pattern)
)
SELECT file_path,
       coalesce(nullif(regexp_extract(file_path, '(^|/)(done|invalid)/[^/]*$', 2), ''), 'pending') AS state,
       coalesce(layout, 'unknown') AS layout, place, captured_at,
       floor(epoch(landed_at::TIMESTAMP - captured_at))::BIGINT AS delay_s
FROM landing_files LEFT JOIN (SELECT * FROM fitting WHERE captured_at IS NOT NULL) USING (file_path)
