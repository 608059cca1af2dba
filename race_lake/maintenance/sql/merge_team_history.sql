-- uses: payloads = stored_and_landed_payloads, team_occurrences
WITH daily AS (
    SELECT merged, team_id, race_Date,
           arg_min(
               struct_pack(name, nationality, first_Appearance, constructors_championships, drivers_championships),
               recency
           ) AS state
    FROM (SELECT *, unnest([false, true]) AS merged FROM team_occurrences)
    WHERE team_id IS NOT NULL AND race_Date IS NOT NULL AND (merged OR file_name IS NULL)
    GROUP BY ALL
),
changes AS (
    SELECT * FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY merged, team_id ORDER BY race_Date)
),
versions AS (
    SELECT merged, team_id, state, race_Date AS valid_from,
           lead(race_Date) OVER (PARTITION BY merged, team_id ORDER BY race_Date) AS valid_to
    FROM changes
)
SELECT team_id, state.*, valid_from, valid_to,
       CASE WHEN earlier_state IS NULL THEN 'inserted'
            WHEN earlier_state IS NOT DISTINCT FROM state AND earlier_end IS NOT DISTINCT FROM valid_to THEN 'kept'
            ELSE 'updated'
       END AS action
FROM versions
LEFT JOIN (SELECT team_id, valid_from, state AS earlier_state, valid_to AS earlier_end FROM versions WHERE NOT merged)
    USING (team_id, valid_from)
WHERE merged
