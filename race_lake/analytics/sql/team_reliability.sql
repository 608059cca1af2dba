-- uses: facts
SELECT season_year, team_Id, count(*) AS starts, count(reason) AS retirements,
       count(reason) / count(*) AS retirement_rate,
       first(reason ORDER BY frequency DESC, reason) AS top_reason, max(frequency) AS top_reason_count
FROM (
    SELECT season_year, team_Id, nullif(lower(trim(retired, ' ')), '') AS reason,
           count(reason) OVER (PARTITION BY season_year, team_Id, reason) AS frequency
    FROM facts
    WHERE team_Id IS NOT NULL
)
GROUP BY ALL
