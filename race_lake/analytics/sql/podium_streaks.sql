-- uses: facts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY driver_Id ORDER BY race_Date, race_Id) AS start,
           count(*) OVER (PARTITION BY driver_Id) AS starts
    FROM facts
    WHERE race_Id IS NOT NULL AND driver_Id IS NOT NULL AND race_Date IS NOT NULL
),
streaks AS (
    SELECT driver_Id, count(*) AS length, min(start) AS first_start, bool_or(start = starts) AS ongoing,
           min(race_Date) AS first_day, max(race_Date) AS last_day
    FROM (SELECT *, row_number() OVER (PARTITION BY driver_Id ORDER BY start) AS podium FROM numbered WHERE rank <= 3)
    GROUP BY driver_Id, start - podium
)
SELECT driver_Id, sum(length)::BIGINT AS podiums, max(length) AS longest_streak,
       first(first_day ORDER BY length DESC, first_start) AS streak_from,
       first(last_day ORDER BY length DESC, first_start) AS streak_to,
       coalesce(max(length) FILTER (ongoing), 0) AS current_streak
FROM streaks
GROUP BY driver_Id
