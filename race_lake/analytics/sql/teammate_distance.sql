-- uses: teammate_links
WITH RECURSIVE origin AS (
    SELECT driver_Id FROM teammate_links GROUP BY driver_Id ORDER BY count(*) DESC, driver_Id LIMIT 1
),
paths(driver_Id, hops, via_Id) USING KEY (driver_Id) AS (
    SELECT driver_Id, 0, NULL::VARCHAR FROM origin
    UNION ALL
    SELECT mate_Id, min(hops) + 1, min(driver_Id)
    FROM paths JOIN teammate_links USING (driver_Id)
    WHERE mate_Id NOT IN (SELECT driver_Id FROM recurring.paths)
    GROUP BY mate_Id
)
SELECT driver_Id, (SELECT driver_Id FROM origin) AS origin_Id, hops, via_Id
FROM (SELECT DISTINCT driver_Id FROM teammate_links) LEFT JOIN paths USING (driver_Id)
