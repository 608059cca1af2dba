-- uses: typed_payloads, track_type_rows, latest_track_type
WITH newest AS (
    SELECT race_Id, circuit.circuitId AS circuit_Id, race_Date FROM typed_payloads
    WHERE race_Id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_Id ORDER BY payload_recency) = 1
)
SELECT newest.*, known.track_type AS track_type_then, known.load_date_time AS known_since,
       today.track_type AS track_type_now
FROM newest
LEFT JOIN latest_track_type today ON today.circuit_Id = newest.circuit_Id
LEFT JOIN track_type_rows known
    ON known.circuit_id = newest.circuit_Id AND timezone('UTC', known.load_date_time) < race_Date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY race_Id ORDER BY known_since DESC, track_type_then DESC NULLS LAST) = 1
