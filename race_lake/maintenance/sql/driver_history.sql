-- uses: driver_occurrences
WITH daily AS (
    SELECT driver_Id, race_Date,
           arg_min(struct_pack(name, surname, shortName, nationality, birthday, number), recency) AS state
    FROM driver_occurrences
    WHERE driver_Id IS NOT NULL AND race_Date IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY driver_Id ORDER BY race_Date)
)
SELECT driver_Id, state.*, (row_number() OVER career)::INT AS version,
       race_Date AS valid_from, lead(race_Date) OVER career AS valid_to
FROM changes
WINDOW career AS (PARTITION BY driver_Id ORDER BY race_Date)
