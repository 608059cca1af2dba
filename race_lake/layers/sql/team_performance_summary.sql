-- uses: facts, dim_teams
SELECT team_Id, (SELECT name FROM dim_teams t WHERE t.team_id = f.team_Id) AS team_name,
       count(DISTINCT race_Id) AS races_entered,
       count(*) FILTER (rank = 1) AS wins, count(*) FILTER (rank <= 3) AS podiums,
       sum(driver_Race_Points) AS total_points, count(DISTINCT driver_Id) AS drivers_used
FROM facts f
WHERE team_Id IS NOT NULL
GROUP BY team_Id
