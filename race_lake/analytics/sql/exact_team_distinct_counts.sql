-- The counts that the sketches estimate.
-- uses: facts
SELECT team_Id, season_year, count(*) AS starts, count(DISTINCT race_Id) AS races, count(DISTINCT driver_Id) AS drivers
FROM facts
WHERE team_Id IS NOT NULL AND season_year IS NOT NULL
GROUP BY team_Id, ROLLUP (season_year)
