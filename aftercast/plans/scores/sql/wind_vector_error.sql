-- uses: paired_forecasts
WITH winds AS (
    SELECT *, -wind_speed_ms * sin(radians(wind_dir_deg)) - obs_u AS u_error,
           -wind_speed_ms * cos(radians(wind_dir_deg)) - obs_v AS v_error
    FROM paired_forecasts
)
SELECT service_id, lead_day, count(*) AS pairs, avg(u_error) AS u_bias, avg(v_error) AS v_bias,
       sqrt(avg(u_error ** 2 + v_error ** 2)) AS vector_rmse, avg(sqrt(obs_u ** 2 + obs_v ** 2)) AS mean_observed_ms
FROM winds
WHERE u_error IS NOT NULL
GROUP BY ALL
