-- uses: located_facts, dim_teams
SELECT f.team_Id, t.name AS team_name,
       count(*) FILTER (class = 'street') AS street_starts, count(*) FILTER (class = 'permanent') AS permanent_starts,
       count(*) FILTER (class = 'hybrid') AS hybrid_starts, count(*) FILTER (class = 'other') AS other_starts,
       avg(points) FILTER (class = 'street') AS street_avg, avg(points) FILTER (class = 'permanent') AS permanent_avg,
       avg(points) FILTER (class = 'hybrid') AS hybrid_avg, avg(points) FILTER (class = 'other') AS other_avg
FROM (SELECT *, if(track_type IN ('street', 'permanent', 'hybrid'), track_type, 'other') AS class FROM located_facts) f
JOIN dim_teams t ON t.team_id = f.team_Id
GROUP BY ALL
