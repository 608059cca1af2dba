-- uses: results, facts
SELECT r.season_year, count(*) AS loaded_rows, count(f.recency) AS fact_rows,
       count(*) - count(f.recency) AS superseded_rows,
       count(f.recency) FILTER (f.driver_Id IS NULL) AS no_driver,
       count(f.recency) FILTER (f.team_Id IS NULL) AS no_team,
       count(f.recency) FILTER (f.circuit_Id IS NULL) AS no_circuit,
       coalesce(sum(points), 0) AS fact_points,
       coalesce(sum(points) FILTER (f.driver_Id IS NOT NULL AND f.team_Id IS NOT NULL), 0) AS summary_points,
       coalesce(sum(points) FILTER (f.driver_Id IS NULL OR f.team_Id IS NULL), 0) AS lost_points
FROM results r LEFT JOIN facts f ON r.recency = f.recency
GROUP BY r.season_year
