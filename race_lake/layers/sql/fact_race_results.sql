-- uses: facts
SELECT season_year, race_Id, driver_Id, team_Id, circuit_Id, race_Name, race_Round, race_Date, race_Time,
       driver_Race_Grid_Position, driver_Race_Final_Position, driver_Race_Points, driver_Race_Fast_Lap,
       driver_Race_Gap_With_Win_Time, load_date_time AS refreshed_at
FROM facts
