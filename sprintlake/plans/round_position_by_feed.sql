-- The round-and-position summary per source feed.
WITH f AS (
    SELECT 'historical' AS feed, pos, "round", CASE WHEN regexp_full_match(regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS t40 FROM cleaned_hist
    UNION ALL
    SELECT 'yearly' AS feed, pos, "round", CASE WHEN regexp_full_match(regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS t40 FROM cleaned_combine
)
SELECT feed, "round", pos,
       CAST(COUNT(*) AS BIGINT) AS players,
       AVG(t40) AS mean_40yd,
       STDDEV_POP(t40) AS stddev_40yd,
       MIN(t40) AS min_40yd,
       MAX(t40) AS max_40yd,
       CAST(COUNT(*) FILTER (WHERE t40 IS NULL) AS BIGINT) AS missing_values_40yd
FROM f
GROUP BY feed, "round", pos
