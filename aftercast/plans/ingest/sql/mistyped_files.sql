-- uses: landed_documents
-- Each value of a pending nws or owm file that cannot take its declared type.
WITH RECURSIVE declared (provider, kind, pattern) AS (
    VALUES
    ('nws', 'OBJECT', 'properties\.(elevation|periods\[\])'),
    ('nws', 'ARRAY', 'properties\.periods'),
    ('nws', 'instant', 'properties\.(updateTime|updated|generatedAt|periods\[\]\.(startTime|endTime))'),
    ('nws', 'integer', 'properties\.periods\[\]\.(number|temperature)'),
    ('nws', 'flag', 'properties\.periods\[\]\.isDaytime'),
    ('nws', 'number', 'properties\.elevation\.value'),
    ('nws', 'text', 'properties\.(validTimes|forecastGenerator|units|elevation\.unitCode)'),
    ('nws', 'text', 'properties\.periods\[\]\.(name|temperature(Unit|Trend)|wind(Speed|Direction)|icon)'),
    ('nws', 'text', 'properties\.periods\[\]\.(short|detailed)Forecast'),
    ('owm', 'text', 'timezone|(current|hourly\[\]|daily\[\])\.weather\[\]\.(main|description|icon)'),
    ('owm', 'text', 'alerts\[\]\.(sender_name|event|description|tags\[\])'),
    ('owm', 'OBJECT', '(hourly|daily|alerts)\[\]|(current|hourly\[\])\.(rain|snow)|daily\[\]\.(temp|feels_like)'),
    ('owm', 'OBJECT', '(current|hourly\[\]|daily\[\])\.weather\[\]'),
    ('owm', 'ARRAY', 'daily|alerts|alerts\[\]\.tags|(current|hourly\[\]|daily\[\])\.weather'),
    ('owm', 'integer', 'timezone_offset|alerts\[\]\.(start|end)|(current|daily\[\])\.(sunrise|sunset)'),
    ('owm', 'integer', '(current|hourly\[\]|daily\[\])\.(dt|weather\[\]\.id)|daily\[\]\.(moonrise|moonset)'),
    ('owm', 'number', 'lat|lon|(current|hourly\[\])\.(temp|feels_like|visibility|(rain|snow)\.1h)'),
    ('owm', 'number', '(current|hourly\[\]|daily\[\])\.(pressure|humidity|dew_point|uvi|clouds|wind_(speed|deg|gust))'),
    ('owm', 'number', 'hourly\[\]\.pop|daily\[\]\.(pop|rain|snow|moon_phase|temp\.(min|max))'),
    ('owm', 'number', 'daily\[\]\.(temp|feels_like)\.(morn|day|eve|night)')
), tree (file_path, provider, json_path, node) AS (
    SELECT file_path, provider, '$', doc FROM landed_documents WHERE provider IN ('nws', 'owm')
    UNION ALL
    SELECT file_path, provider, json_path || coalesce('.' || member, '[' || place || ']'), child
    FROM (
        SELECT file_path, provider, json_path, unnest(json_keys(node)) AS member,
               unnest(range(json_array_length(node)::BIGINT)) AS place,
               unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM tree
    )
), nodes AS (
    SELECT file_path, provider, json_path, regexp_replace(json_path[3:], '\[\d+\]', '[]', 'g') AS location,
           json_type(node) AS found, node ->> '$' AS text
    FROM tree
    WHERE json_type(node) <> 'NULL'
), kinds AS (
    SELECT provider, location, kind
    FROM (SELECT DISTINCT provider, location FROM nodes) JOIN declared USING (provider)
    WHERE regexp_full_match(location, pattern)
)
SELECT file_path, json_path, found
FROM nodes JOIN kinds USING (provider, location)
WHERE CASE kind
          WHEN 'instant' THEN try_strptime(regexp_replace(text, '(\.\d+)?Z$', '\1+00:00'), [
              '%Y-%m-%dT%H:%M%z', '%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z'
          ]) IS NULL
          WHEN 'integer' THEN try_cast(regexp_extract(text, '^ *[+-]?\d+ *$') AS BIGINT) IS NULL
          WHEN 'number' THEN isfinite(try_cast(text AS DOUBLE)) IS NOT TRUE
          WHEN 'flag' THEN found <> 'BOOLEAN'
          WHEN 'text' THEN found IN ('OBJECT', 'ARRAY')
          ELSE found <> kind
      END
