-- uses: results
SELECT season_year, previous + 1 AS first_round, race_Round - 1 AS last_round,
       race_Round - previous - 1 AS rounds_missing
FROM (
    SELECT *, lag(race_Round, 1, 0) OVER (PARTITION BY season_year ORDER BY race_Round) AS previous
    FROM (SELECT DISTINCT season_year, race_Round FROM results WHERE season_year IS NOT NULL AND race_Round >= 1)
)
WHERE race_Round - previous > 1
