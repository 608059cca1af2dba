-- uses: facts, dim_drivers, dim_teams, dim_circuits
SELECT race_Id, f.driver_Id, f.team_Id, f.circuit_Id, season_year, f.race_Date, driver_Race_Final_Position,
       driver_Race_Points, d.name AS driver_name, d.surname AS driver_surname, d.nationality AS driver_nationality,
       t.name AS team_name, c.name AS circuit_name, c.country, c.track_type
FROM facts f
LEFT JOIN dim_drivers d ON d.driver_Id = f.driver_Id
LEFT JOIN dim_teams t ON t.team_id = f.team_Id
LEFT JOIN dim_circuits c ON c.circuit_Id = f.circuit_Id
