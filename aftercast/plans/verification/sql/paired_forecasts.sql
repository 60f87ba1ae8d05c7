-- uses: distinct_forecasts, interval_means
-- Each forecast that was issued in time, beside what was observed in its zone and interval.
SELECT * FROM distinct_forecasts JOIN interval_means USING (zone_id, target_start, target_finish)
WHERE issued_at <= target_start
