SELECT circuit_id AS circuit_Id, track_type, load_date_time FROM circuit_track_type
