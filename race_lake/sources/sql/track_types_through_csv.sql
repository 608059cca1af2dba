-- The loaded track types after being written as CSV and read again, which turns empty text into null.
SELECT nullif(circuit_id, '') AS circuit_Id, nullif(track_type, '') AS track_type, load_date_time
FROM circuit_track_type
