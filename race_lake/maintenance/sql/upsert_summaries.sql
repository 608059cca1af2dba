-- Merging must give what a rebuild over stored and landed payloads gives.
-- uses: payloads = stored_and_landed_payloads, driver_performance_summary
SELECT * FROM driver_performance_summary
