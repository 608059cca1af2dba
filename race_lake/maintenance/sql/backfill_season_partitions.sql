-- uses: payloads = stored_and_landed_payloads, results
SELECT season_year, count(*) FILTER (was_fact) AS rows_before, count(*) FILTER (is_fact) AS rows_after,
       count(DISTINCT race_Id) FILTER (is_fact) AS races_after,
       coalesce(sum(driver_Race_Points) FILTER (is_fact), 0) AS points_after,
       bool_or(was_fact <> is_fact) AS rewritten
FROM (
    SELECT *,
           recency = min(recency) OVER same_key AS is_fact,
           recency IS NOT DISTINCT FROM min(recency) FILTER (file_name IS NULL) OVER same_key AS was_fact
    FROM results
    WINDOW same_key AS (PARTITION BY race_Id, driver_Id)
)
WHERE was_fact OR is_fact
GROUP BY season_year
