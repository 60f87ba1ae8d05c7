WITH named AS (
    SELECT *, regexp_extract(file_path, '/nws_hr_fc_(\d+_\d+)_\d{4}-\d\d-\d\d_\d\d-\d\d\.json$', 1) AS place
    FROM landing_files
    WHERE file_path LIKE 'nws/hourly/%' AND strlen(body) >= 1000 AND place <> ''
), bodies AS (
    SELECT body, count(*) AS copies, count(DISTINCT place) AS places,
           first(file_path ORDER BY landed_at, file_path) AS original_path,
           first(place ORDER BY landed_at, file_path) AS original_place
    FROM named
    GROUP BY body
)
SELECT file_path, place, copies, places, original_path, place <> original_place AS suspect
FROM named JOIN bodies USING (body)
WHERE places > 1
