-- uses: facts
SELECT *,
       rank() OVER (season ORDER BY points DESC, wins DESC, second_places DESC, third_places DESC) AS standing,
       max(points) OVER season - points AS points_behind
FROM (
    SELECT season_year, driver_Id, count(*) AS starts, sum(points) AS points, count(*) FILTER (rank = 1) AS wins,
           count(*) FILTER (rank = 2) AS second_places, count(*) FILTER (rank = 3) AS third_places
    FROM facts
    WHERE season_year IS NOT NULL AND driver_Id IS NOT NULL
    GROUP BY ALL
)
WINDOW season AS (PARTITION BY season_year)
