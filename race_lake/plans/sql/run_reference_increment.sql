-- uses: track_type_rows = stored_and_uploaded_track_types, circuit_summary
SELECT s.*,
       (SELECT t.track_type FROM circuit_track_type t
        WHERE t.circuit_id = s.circuit_Id
        ORDER BY t.load_date_time DESC, t.track_type DESC NULLS LAST
        LIMIT 1) AS previous_track_type
FROM circuit_summary s
