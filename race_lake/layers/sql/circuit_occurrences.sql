-- uses: typed_payloads
SELECT circuit.circuitId AS circuit_Id, circuit.circuitName AS name, circuit.city, circuit.country,
       circuit.circuitLength AS length, try_cast(circuit.corners AS INT) AS corners,
       try_cast(circuit.firstParticipationYear AS INT) AS first_Participation_Year, circuit.lapRecord AS lap_Record,
       circuit.fastestLapDriverId AS fastest_Lap_Driver_Id, circuit.fastestLapTeamId AS fastest_Lap_Team_Id,
       try_cast(circuit.fastestLapYear AS INT) AS fastest_Lap_Year,
       race_Date, load_date_time, payload_id, payload_recency
FROM typed_payloads
