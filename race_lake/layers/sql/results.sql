-- uses: result_elements
SELECT season_year, race_Id, result.driver.driverId AS driver_Id, result.team.teamId AS team_Id, circuit_Id,
       race_Name, race_Round, race_Date, race_Time,
       result.grid AS driver_Race_Grid_Position, result.position AS driver_Race_Final_Position,
       result.points::FLOAT AS driver_Race_Points, result.fastLap AS driver_Race_Fast_Lap,
       result.time AS driver_Race_Gap_With_Win_Time,
       load_date_time, payload_id, result_index, file_name, recency, rank, result.retired AS retired
FROM result_elements
