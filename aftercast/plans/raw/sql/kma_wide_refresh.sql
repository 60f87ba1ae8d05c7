-- uses: kma_wide_by_origin
SELECT base_timestamp, fcst_timestamp, nx, ny,
       max(COLUMNS(* EXCLUDE (base_timestamp, fcst_timestamp, nx, ny, origin))),
       if(count(*) = 2, 'both', min(origin)) AS origin
FROM kma_wide_by_origin
GROUP BY base_timestamp, fcst_timestamp, nx, ny
