-- uses: circuit_occurrences, latest_track_type
SELECT circuit_Id, name, city, country,
       (SELECT track_type FROM latest_track_type t WHERE t.circuit_Id = c.circuit_Id) AS track_type,
       c.* EXCLUDE (circuit_Id, name, city, country, payload_id, payload_recency)
FROM circuit_occurrences c
QUALIFY row_number() OVER (PARTITION BY circuit_Id ORDER BY race_Date DESC NULLS LAST, payload_recency) = 1
