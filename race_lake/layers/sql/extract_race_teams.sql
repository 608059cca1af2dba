-- uses: team_occurrences
SELECT * EXCLUDE (file_name, recency) FROM team_occurrences
