-- Each forecast once, with its lead and its target day.
SELECT DISTINCT
       * REPLACE (issued_at::TIMESTAMP AS issued_at, target_start::TIMESTAMP AS target_start,
                  target_finish::TIMESTAMP AS target_finish),
       floor((epoch_us(target_start) - epoch_us(issued_at)) / 3600e6)::BIGINT AS lead_hours,
       floor(lead_hours / 24)::BIGINT AS lead_day, target_start::DATE AS target_day
FROM forecasts
