-- Schools with rank at most ten by athletes, ties at the cut kept, with their share of all rows.
WITH c AS (
    SELECT regexp_replace(school, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS school, COUNT(*) AS athletes FROM draft_history GROUP BY 1
), r AS (
    SELECT school, CAST(athletes AS BIGINT) AS athletes, CAST(rank() OVER (ORDER BY athletes DESC) AS INTEGER) AS "rank",
           athletes / (SELECT COUNT(*) FROM draft_history) AS share
    FROM c
)
SELECT * FROM r WHERE "rank" <= 10
