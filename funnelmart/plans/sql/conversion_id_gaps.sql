-- The distance from each id to the next, where it is more than one.
SELECT id + 1 AS gap_start, lead(id) OVER (ORDER BY id) - 1 AS gap_end,
       gap_end - id AS missing_ids
FROM (SELECT DISTINCT conversion_id AS id FROM conversion_raw WHERE conversion_id IS NOT NULL)
QUALIFY missing_ids > 0
