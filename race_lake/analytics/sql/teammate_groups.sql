-- uses: teammate_links
WITH RECURSIVE reached AS (
    SELECT driver_Id, driver_Id AS start_Id FROM teammate_links GROUP BY driver_Id HAVING min(mate_Id) = driver_Id
    UNION
    SELECT mate_Id, start_Id FROM reached JOIN teammate_links USING (driver_Id) WHERE mate_Id > start_Id
)
SELECT driver_Id, group_Id, count(*) OVER (PARTITION BY group_Id) AS group_size, teammates
FROM (SELECT driver_Id, min(start_Id) AS group_Id FROM reached GROUP BY driver_Id)
JOIN (SELECT driver_Id, count(*) - 1 AS teammates FROM teammate_links GROUP BY driver_Id) USING (driver_Id)
