-- The rebuilt warehouse must say what the history says.
-- uses: track_type_rows = track_types_through_csv, circuit_summary
SELECT * FROM circuit_summary
