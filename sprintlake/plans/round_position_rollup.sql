-- Round-and-position summary with per-round subtotals and a grand total.
WITH combined AS (
    SELECT player, pos, "round", CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t AS DOUBLE) END AS t40
    FROM (
        SELECT player, pos, "round", regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM cleaned_hist
        UNION ALL
        SELECT player, pos, "round", regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM cleaned_combine
    )
)
SELECT CASE GROUPING("round", pos) WHEN 0 THEN 'round_pos' WHEN 1 THEN 'round' ELSE 'all' END AS level,
       "round", pos,
       CAST(COUNT(*) AS BIGINT) AS players,
       AVG(t40) AS mean_40yd,
       STDDEV_POP(t40) AS stddev_40yd,
       MIN(t40) AS min_40yd,
       MAX(t40) AS max_40yd,
       CAST(COUNT(*) FILTER (WHERE t40 IS NULL) AS BIGINT) AS missing_values_40yd
FROM combined
GROUP BY ROLLUP ("round", pos)
