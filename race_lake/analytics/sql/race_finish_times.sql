-- uses: facts
WITH classed AS (
    SELECT race_Id, driver_Id,
           CASE WHEN regexp_full_match(text, '\d{1,3}:[0-5]\d:[0-5]\d\.\d{3}') THEN 'total'
                WHEN regexp_full_match(text, '\+\d{1,3}\.\d{3}|\+\d{1,3}:[0-5]\d\.\d{3}') THEN 'gap'
                WHEN regexp_full_match(text, '\+\d{1,3} laps?') THEN 'lapped'
                ELSE 'other'
           END AS kind,
           CASE WHEN kind <> 'other' THEN regexp_extract_all(text, '\d+')::BIGINT[] END AS parts,
           parts[-1] + 1000 * parts[-2] + 60000 * coalesce(parts[-3], 0) + 3600000 * coalesce(parts[-4], 0) AS amount
    FROM (SELECT *, driver_Race_Gap_With_Win_Time AS text FROM facts)
    WHERE race_Id IS NOT NULL AND driver_Id IS NOT NULL
)
SELECT race_Id, driver_Id, kind,
       CASE kind WHEN 'total' THEN amount WHEN 'gap' THEN base + amount END AS finish_ms,
       CASE kind WHEN 'total' THEN amount - base WHEN 'gap' THEN amount END AS gap_ms,
       CASE kind WHEN 'lapped' THEN parts[1]::INT END AS laps_down
FROM (SELECT *, min(amount) FILTER (kind = 'total') OVER (PARTITION BY race_Id) AS base FROM classed)
