-- uses: kma_wide_by_origin
SELECT * EXCLUDE (origin) FROM kma_wide_by_origin WHERE origin = 'stored'
