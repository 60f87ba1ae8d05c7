-- uses: kma_items
-- The usable items of pending kma observation files, with their value as a number if it is one.
SELECT file_path, nx, ny, base_timestamp AS observed_at, category,
       try_cast(regexp_extract(obsr_value, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS parsed,
       CASE WHEN isfinite(parsed) THEN parsed END AS number
FROM kma_items
WHERE regexp_full_match(folder, 'kma/obs/[^/]+/') AND base_timestamp IS NOT NULL AND nx IS NOT NULL AND ny IS NOT NULL
