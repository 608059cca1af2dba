-- uses: facts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY driver_Id ORDER BY race_Date, race_Id) AS start,
           row_number() OVER (PARTITION BY driver_Id, team_Id ORDER BY race_Date, race_Id) AS start_with_team
    FROM facts
    WHERE race_Id IS NOT NULL AND driver_Id IS NOT NULL AND team_Id IS NOT NULL AND race_Date IS NOT NULL
)
SELECT driver_Id, row_number() OVER career AS stint, team_Id, min(race_Date) AS first_race_date,
       max(race_Date) AS last_race_date, count(*) AS races, sum(points) AS points,
       lag(team_Id) OVER career AS previous_team_Id
FROM numbered
GROUP BY driver_Id, team_Id, start - start_with_team
WINDOW career AS (PARTITION BY driver_Id ORDER BY min(start))
