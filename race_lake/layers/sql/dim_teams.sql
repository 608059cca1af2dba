-- uses: team_occurrences
SELECT * EXCLUDE (payload_id, result_index, file_name, recency)
FROM team_occurrences
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY race_Date DESC NULLS LAST, recency) = 1
