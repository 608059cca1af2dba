-- uses: results, team_occurrences
WITH years AS (SELECT DISTINCT year(timezone('UTC', load_date_time))::INT AS as_of_year FROM raw_race),
facts_then AS (
    SELECT * FROM results JOIN years ON year(timezone('UTC', load_date_time)) <= as_of_year
    QUALIFY row_number() OVER (PARTITION BY as_of_year, race_Id, driver_Id ORDER BY recency) = 1
),
names_then AS (
    SELECT as_of_year, team_id, name AS team_name
    FROM team_occurrences JOIN years ON year(timezone('UTC', load_date_time)) <= as_of_year
    QUALIFY row_number() OVER (PARTITION BY as_of_year, team_id ORDER BY race_Date DESC NULLS LAST, recency) = 1
)
SELECT as_of_year, team_Id, team_name, count(DISTINCT race_Id) AS races_entered,
       count(*) FILTER (rank = 1) AS wins, count(*) FILTER (rank <= 3) AS podiums,
       sum(driver_Race_Points) AS total_points, count(DISTINCT driver_Id) AS drivers_used
FROM facts_then JOIN names_then USING (as_of_year, team_Id)
GROUP BY ALL
