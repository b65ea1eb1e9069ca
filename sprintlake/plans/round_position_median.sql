-- Exact median time per round and position over both cleaned feeds.
WITH combined AS (
    SELECT player, pos, "round", CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t AS DOUBLE) END AS t40
    FROM (
        SELECT player, pos, "round", regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM cleaned_hist
        UNION ALL
        SELECT player, pos, "round", regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM cleaned_combine
    )
)
SELECT "round", pos, CAST(COUNT(*) AS BIGINT) AS players, CAST(COUNT(t40) AS BIGINT) AS timed, MEDIAN(t40) AS median_40yd
FROM combined
GROUP BY "round", pos
