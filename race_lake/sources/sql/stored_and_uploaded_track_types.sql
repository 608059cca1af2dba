-- uses: ingest_track_types
SELECT circuit_Id, track_type, load_date_time FROM ingest_track_types
UNION ALL
SELECT circuit_id, track_type, load_date_time FROM circuit_track_type
