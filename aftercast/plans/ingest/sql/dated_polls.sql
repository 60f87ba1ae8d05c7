-- Each metno poll with the date of the version that it brought, if it brought one.
SELECT point_key, polled_at::TIMESTAMP AS polled_at, http_status, strlen(body) AS body_bytes,
       CASE WHEN http_status = 200 AND body IS NOT NULL
            THEN try_strptime(last_modified, '%a, %d %b %Y %H:%M:%S GMT') END AS modified_at
FROM metno_polls
