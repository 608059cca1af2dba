-- uses: located_facts
SELECT (3 - grouping(season_year) - grouping(country) - grouping(track_type))::INT AS depth,
       season_year, country, track_type, count(*) AS starts, count(DISTINCT race_Id) AS races,
       count(DISTINCT driver_Id) AS drivers, count(DISTINCT team_Id) AS teams, sum(points) AS points
FROM located_facts
GROUP BY ROLLUP (season_year, country, track_type)
HAVING count(*) > 0
