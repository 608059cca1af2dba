-- uses: result_elements
SELECT t.teamId AS team_id, t.teamName AS name, t.nationality,
       try_cast(t.firstAppareance AS INT) AS first_Appearance,
       try_cast(t.constructorsChampionships AS INT) AS constructors_championships,
       try_cast(t.driversChampionships AS INT) AS drivers_championships,
       race_Date, load_date_time, payload_id, result_index, file_name, recency
FROM (SELECT *, result.team AS t FROM result_elements)
