-- uses: temperature_errors
SELECT service_id, target_day, count(*) AS errors, avg(temp_error) AS bias, avg(abs(temp_error)) AS mae,
       sqrt(avg(temp_error ** 2)) AS rmse
FROM temperature_errors
GROUP BY ALL
