-- Every stored spelling of each trimmed, upper-cased position code, with its rows and the code's spelling count.
WITH v AS (
    SELECT position AS variant, CAST(COUNT(*) AS BIGINT) AS "rows",
           upper(regexp_replace(position, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS position_code
    FROM draft_history
    GROUP BY position
)
SELECT position_code, variant, "rows", CAST(COUNT(*) OVER (PARTITION BY position_code) AS BIGINT) AS variants
FROM v
