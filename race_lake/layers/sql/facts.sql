-- The current results, with what the reports derive from them.
-- uses: results
SELECT *,
       coalesce(driver_Race_Points, 0)::DOUBLE AS points,
       CASE WHEN regexp_full_match(driver_Race_Fast_Lap, '\d{1,2}:[0-5]\d\.\d{3}')
            THEN nullif(split_part(driver_Race_Fast_Lap, ':', 1)::BIGINT * 60000
                        + replace(split_part(driver_Race_Fast_Lap, ':', 2), '.', '')::BIGINT, 0)
       END AS lap_ms
FROM results
QUALIFY row_number() OVER (PARTITION BY race_Id, driver_Id ORDER BY recency) = 1
