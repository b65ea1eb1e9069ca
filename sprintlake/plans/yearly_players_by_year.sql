-- Per combine year and position: athletes the yearly cleaner keeps, timed ones and mean time.
WITH yc AS (
    SELECT p AS player, ps AS pos, CASE WHEN regexp_full_match(f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(f AS DOUBLE) END AS t40,
           CASE WHEN d = '' THEN 'Undrafted'
                WHEN len(string_split(d, '/')) >= 2 THEN regexp_replace(string_split(d, '/')[2], '[^0-9]', '', 'g')
           END AS "round",
           combine_year
    FROM (
        SELECT regexp_replace(player, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p, regexp_replace(pos, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ps, regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f, drafted_tm_rnd_yr AS raw_draft,
               regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d, combine_year
        FROM combine_yearly
    )
    WHERE raw_draft IS NOT NULL AND ps IN ('QB', 'WR', 'TE', 'RB') AND f IS NOT NULL AND f NOT IN ('', 'N/A')
)
SELECT CAST(combine_year AS INTEGER) AS combine_year, pos, CAST(COUNT(*) AS BIGINT) AS players,
       CAST(COUNT(t40) AS BIGINT) AS timed, AVG(t40) AS mean_40yd
FROM yc
GROUP BY combine_year, pos
