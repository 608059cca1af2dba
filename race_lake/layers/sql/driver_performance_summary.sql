-- uses: facts, dim_drivers, dim_teams
SELECT season_year,
       driver_Id, (SELECT name FROM dim_drivers d WHERE d.driver_Id = f.driver_Id) AS driver_name,
       team_Id, (SELECT name FROM dim_teams t WHERE t.team_id = f.team_Id) AS team_name,
       count(DISTINCT race_Id) AS races_entered,
       count(*) FILTER (rank = 1) AS wins, count(*) FILTER (rank <= 3) AS podiums,
       sum(driver_Race_Points) AS total_points, avg(rank) AS avg_finish_position,
       min(driver_Race_Final_Position) AS best_finish_position, min(rank) AS best_finish_rank
FROM facts f
WHERE driver_Id IS NOT NULL AND team_Id IS NOT NULL
GROUP BY season_year, driver_Id, team_Id
