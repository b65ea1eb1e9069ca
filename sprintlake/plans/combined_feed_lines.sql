-- Export lines of the combined feed: unquoted, comma-joined, NULL as \N.
WITH combined AS (
    SELECT player, pos, "round", CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t AS DOUBLE) END AS t40
    FROM (
        SELECT player, pos, "round", regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM cleaned_hist
        UNION ALL
        SELECT player, pos, "round", regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM cleaned_combine
    )
)
SELECT concat_ws(',', coalesce(player, '\N'), coalesce(pos, '\N'), coalesce(CAST(t40 AS VARCHAR), '\N'),
                 coalesce("round", '\N')) AS line
FROM combined
