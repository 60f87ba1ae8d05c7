-- uses: dated_polls
SELECT point_key, count(DISTINCT polled_at) AS polls, count(DISTINCT modified_at) AS versions,
       count(DISTINCT polled_at) FILTER (http_status >= 400) AS failed_polls, max(modified_at) AS newest_modified,
       first(polled_at ORDER BY modified_at DESC, polled_at) FILTER (modified_at IS NOT NULL) AS newest_first_polled
FROM dated_polls
GROUP BY point_key
