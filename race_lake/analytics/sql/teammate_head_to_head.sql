-- uses: facts
SELECT a.team_Id, a.driver_Id AS driver_a, b.driver_Id AS driver_b, count(*) AS races,
       count(*) FILTER (a.rank < b.rank OR (a.rank IS NOT NULL AND b.rank IS NULL)) AS a_ahead,
       count(*) FILTER (b.rank < a.rank OR (b.rank IS NOT NULL AND a.rank IS NULL)) AS b_ahead,
       sum(a.points) AS a_points, sum(b.points) AS b_points
FROM facts a JOIN facts b ON a.race_Id = b.race_Id AND a.team_Id = b.team_Id AND a.driver_Id < b.driver_Id
GROUP BY ALL
