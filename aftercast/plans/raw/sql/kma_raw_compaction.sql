SELECT category, fcst_value, nx, ny,
       base_timestamp::TIMESTAMP AS base_timestamp, fcst_timestamp::TIMESTAMP AS fcst_timestamp,
       year(fcst_timestamp)::INT AS fcst_year, count(*) AS copies
FROM raw_kma
GROUP BY ALL
