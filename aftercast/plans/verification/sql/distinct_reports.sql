-- Each station report once.
SELECT DISTINCT * REPLACE (observed_at::TIMESTAMP AS observed_at, received_at::TIMESTAMP AS received_at)
FROM observations
