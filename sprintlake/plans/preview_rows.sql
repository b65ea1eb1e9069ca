-- The first ten combined rows by player, pos, 40yd and round, NULL first.
WITH combined AS (
    SELECT player, pos, "round", CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t AS DOUBLE) END AS t40
    FROM (
        SELECT player, pos, "round", regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM cleaned_hist
        UNION ALL
        SELECT player, pos, "round", regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM cleaned_combine
    )
)
SELECT player, pos, t40 AS "40yd", "round"
FROM combined
ORDER BY player ASC NULLS FIRST, pos ASC NULLS FIRST, t40 ASC NULLS FIRST, "round" ASC NULLS FIRST
LIMIT 10
