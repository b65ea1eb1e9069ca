-- Skill-position athletes of the historical feed: player without its id suffix,
-- trimmed position, time as a double (NULL when not a number) and draft round.
WITH t AS (
    SELECT regexp_replace(position, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pos,
           regexp_replace(player, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p,
           regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s,
           regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
    FROM draft_history
), k AS (
    SELECT *, string_split(d, '/') AS tok,
           regexp_replace(string_split(d, '/')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS second
    FROM t
    WHERE pos IN ('QB', 'WR', 'TE', 'RB')
)
SELECT regexp_replace(split_part(p, '\', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS player,
       pos,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(s AS DOUBLE) END AS "40yd",
       CASE WHEN d = 'NA' THEN 'Undrafted'
            WHEN len(tok) = 4 THEN
                CASE WHEN regexp_replace(second, '[^0-9]', '', 'g') = '' THEN second
                     ELSE coalesce(nullif(regexp_replace(regexp_replace(second, '[^0-9]', '', 'g'), '^0+', ''), ''), '0')
                END
       END AS "round"
FROM k
