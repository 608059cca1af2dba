-- uses: team_occurrences
SELECT DISTINCT team_id, name, nationality, first_Appearance, constructors_championships, drivers_championships
FROM team_occurrences
WHERE team_id IS NOT NULL
