-- uses: results, latest_track_type
SELECT payload_id, result_index, race_Id, driver_Id, team_Id, r.circuit_Id, track_type, r.load_date_time
FROM results r LEFT JOIN latest_track_type t ON t.circuit_Id = r.circuit_Id
WHERE rank = 1
