-- uses: kma_wide_view
SELECT * FROM kma_wide_view
