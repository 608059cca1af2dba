-- uses: located_facts
SELECT track_type, grid_slot, count(*) AS starts, count(*) FILTER (rank = 1) AS wins,
       count(*) FILTER (rank <= 3) AS podiums, count(*) FILTER (rank IS NULL) AS unranked,
       avg(grid_slot::BIGINT - rank) AS avg_places_gained
FROM (
    SELECT *, CASE WHEN regexp_full_match(driver_Race_Grid_Position, ' *\+?\d+ *')
                   THEN nullif(try_cast(driver_Race_Grid_Position AS INT), 0) END AS grid_slot
    FROM located_facts
)
GROUP BY ALL
