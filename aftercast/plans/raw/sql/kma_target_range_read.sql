SELECT category, fcst_value, nx, ny,
       base_timestamp::TIMESTAMP AS base_timestamp, fcst_timestamp::TIMESTAMP AS fcst_timestamp,
       year(fcst_timestamp)::INT AS fcst_year
FROM raw_kma
WHERE fcst_timestamp >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND fcst_timestamp < TIMESTAMPTZ '2022-01-02 00:00:00+00'
