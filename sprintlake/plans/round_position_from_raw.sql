-- Round-and-position summary over the cleaned rows of both raw feeds.
WITH h AS (
    SELECT regexp_replace(position, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pos,
           regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s,
           regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
    FROM draft_history
), hc AS (
    SELECT pos,
           CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s AS DOUBLE) END AS t40,
           CASE WHEN d = 'NA' THEN 'Undrafted'
                WHEN len(string_split(d, '/')) = 4 THEN
                    CASE WHEN regexp_replace(string_split(d, '/')[2], '[^0-9]', '', 'g') = ''
                         THEN regexp_replace(string_split(d, '/')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                         ELSE coalesce(nullif(regexp_replace(regexp_replace(string_split(d, '/')[2], '[^0-9]', '', 'g'), '^0+', ''), ''), '0')
                    END
           END AS "round"
    FROM h
    WHERE pos IN ('QB', 'WR', 'TE', 'RB')
), y AS (
    SELECT regexp_replace(pos, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ps,
           regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f,
           drafted_tm_rnd_yr AS raw_draft,
           regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
    FROM combine_yearly
), yc AS (
    SELECT ps AS pos,
           CASE WHEN regexp_full_match(f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(f AS DOUBLE) END AS t40,
           CASE WHEN d = '' THEN 'Undrafted'
                WHEN len(string_split(d, '/')) >= 2 THEN regexp_replace(string_split(d, '/')[2], '[^0-9]', '', 'g')
           END AS "round"
    FROM y
    WHERE raw_draft IS NOT NULL AND ps IN ('QB', 'WR', 'TE', 'RB') AND f IS NOT NULL AND f NOT IN ('', 'N/A')
), combined AS (
    SELECT "round", pos, t40 FROM hc
    UNION ALL
    SELECT "round", pos, t40 FROM yc
)
SELECT "round", pos,
       CAST(COUNT(*) AS BIGINT) AS players,
       AVG(t40) AS mean_40yd,
       STDDEV_POP(t40) AS stddev_40yd,
       MIN(t40) AS min_40yd,
       MAX(t40) AS max_40yd,
       CAST(COUNT(*) FILTER (WHERE t40 IS NULL) AS BIGINT) AS missing_values_40yd
FROM combined
GROUP BY "round", pos
