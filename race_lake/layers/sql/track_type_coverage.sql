-- uses: dim_circuits
SELECT country, track_type, count(*) AS circuits,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share, max(race_Date) AS last_race_date
FROM dim_circuits
WHERE circuit_Id IS NOT NULL
GROUP BY country, track_type
