-- uses: landed_documents
WITH levels (provider, level, location, declared) AS (
    VALUES
    ('kma', 'item', '$.response.body.items.item', 'category fcstValue nx ny baseDate baseTime fcstDate fcstTime'),
    ('nws', 'properties', '$.properties',
     'updateTime updated generatedAt validTimes forecastGenerator units elevation periods'),
    ('nws', 'period', '$.properties.periods',
     'number name startTime endTime isDaytime temperature temperatureUnit temperatureTrend windSpeed windDirection '
     || 'icon shortForecast detailedForecast'),
    ('owm', 'top', '$', 'lat lon timezone timezone_offset current hourly daily alerts'),
    ('owm', 'current', '$.current',
     'dt sunrise sunset temp feels_like visibility pressure humidity dew_point uvi clouds wind_speed wind_deg '
     || 'wind_gust weather rain snow'),
    ('owm', 'hourly', '$.hourly',
     'dt temp feels_like visibility pressure humidity dew_point uvi clouds wind_speed wind_deg wind_gust weather '
     || 'rain snow pop'),
    ('owm', 'daily', '$.daily',
     'dt sunrise sunset moonrise moonset moon_phase temp feels_like pressure humidity dew_point uvi clouds '
     || 'wind_speed wind_deg wind_gust weather pop rain snow')
), objects AS (
    SELECT provider, level, file_path, landed_at, declared,
           unnest(CASE WHEN level IN ('item', 'period', 'hourly', 'daily')
                       THEN json_extract(json_extract(doc, location), '$[*]')
                       ELSE [json_extract(doc, location)] END) AS found
    FROM landed_documents JOIN levels USING (provider)
), found_keys AS (
    SELECT *, unnest(list_distinct(json_keys(found))) AS json_key FROM objects
)
SELECT provider, level, json_key,
       count(DISTINCT file_path) AS files, count(*) AS occurrences, min(landed_at) AS first_landed_at
FROM found_keys
WHERE NOT list_contains(string_split(declared, ' '), json_key)
GROUP BY ALL
