-- Round-and-position measures per draft-class year of the cleaned historical rows.
WITH hc AS (
    SELECT regexp_replace(split_part(regexp_replace(player, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS player,
           pos,
           CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s AS DOUBLE) END AS t40,
           CASE WHEN d = 'NA' THEN 'Undrafted'
                WHEN len(string_split(d, '/')) = 4 THEN
                    CASE WHEN regexp_replace(string_split(d, '/')[2], '[^0-9]', '', 'g') = '' THEN regexp_replace(string_split(d, '/')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                         ELSE coalesce(nullif(regexp_replace(regexp_replace(string_split(d, '/')[2], '[^0-9]', '', 'g'), '^0+', ''), ''), '0')
                    END
           END AS "round",
           y
    FROM (
        SELECT player, regexp_replace(position, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pos, regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s, regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d, regexp_replace(year, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS y
        FROM draft_history
    )
    WHERE pos IN ('QB', 'WR', 'TE', 'RB')
)
SELECT CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS year, "round", pos,
       CAST(COUNT(*) AS BIGINT) AS players,
       AVG(t40) AS mean_40yd,
       STDDEV_POP(t40) AS stddev_40yd,
       MIN(t40) AS min_40yd,
       MAX(t40) AS max_40yd,
       CAST(COUNT(*) FILTER (WHERE t40 IS NULL) AS BIGINT) AS missing_values_40yd
FROM hc
GROUP BY 1, "round", pos
