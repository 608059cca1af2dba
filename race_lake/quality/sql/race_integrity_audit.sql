-- uses: typed_payloads, result_elements
WITH newest AS (
    SELECT race_Id, payload_id, total FROM typed_payloads
    WHERE race_Id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_Id ORDER BY payload_recency) = 1
),
listed AS (
    SELECT payload_id, result_index, rank, result.driver.driverId AS driver_Id, result.team.teamId AS team_Id,
           count(*) OVER (PARTITION BY payload_id, result.driver.driverId) AS listings
    FROM result_elements
),
counted AS (
    SELECT race_Id, payload_id, count(result_index) AS result_count, count(*) FILTER (rank = 1) AS winners,
           count(result_index) FILTER (driver_Id IS NULL OR team_Id IS NULL) AS missing_ids,
           count(DISTINCT driver_Id) FILTER (listings > 1) AS repeated_drivers,
           coalesce(max(rank) FILTER (rank > 0), 0) - count(DISTINCT rank) FILTER (rank > 0) AS skipped_ranks,
           coalesce(total > count(result_index), false) AS cut_short
    FROM newest LEFT JOIN listed USING (payload_id)
    GROUP BY race_Id, payload_id, total
)
SELECT *, winners = 1 AND missing_ids + repeated_drivers + skipped_ranks = 0 AND NOT cut_short AS sound FROM counted
