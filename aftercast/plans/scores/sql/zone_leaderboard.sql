-- uses: temperature_errors
WITH qualifying AS (
    SELECT zone_id, service_id, service_name, count(*) AS errors, avg(abs(temp_error)) AS mae
    FROM temperature_errors LEFT JOIN services USING (service_id)
    WHERE lead_hours < 48 AND is_closed IS NOT TRUE
    GROUP BY ALL
    HAVING errors >= 24
)
SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY round(mae, 6), service_id))::INT AS standing,
       service_id, service_name, errors, mae, count(*) OVER (PARTITION BY zone_id) AS contenders
FROM qualifying
QUALIFY standing <= 3
