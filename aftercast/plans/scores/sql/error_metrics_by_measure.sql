-- uses: amount_errors
SELECT service_id, measure, lead_day, count(*) AS errors, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, max(abs(miss)) AS max_abs_error
FROM amount_errors
GROUP BY ALL
