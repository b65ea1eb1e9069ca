-- Per position, the six tests by the share of their variation that lies between draft rounds, over both raw feeds.
WITH current_files AS (
    SELECT * FROM yearly_uploads AS u WHERE loaded_at = (SELECT max(loaded_at) FROM yearly_uploads AS v WHERE v.file_name = u.file_name)
), raw_rows AS (
    SELECT 'hist' AS feed, position AS pos, drafted_tm_rnd_yr AS d, sprint_40yd, vertical_jump, bench_press_reps, broad_jump, agility_3cone, shuttle
    FROM draft_history
    UNION ALL
    SELECT 'yearly', pos, drafted_tm_rnd_yr, forty_yd, vertical, bench, broad_jump, three_cone, shuttle FROM current_files WHERE drafted_tm_rnd_yr IS NOT NULL
), long_rows AS (
    UNPIVOT (
        SELECT feed, regexp_replace(COLUMNS(* EXCLUDE feed), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FROM raw_rows
    ) ON sprint_40yd, vertical_jump, bench_press_reps, broad_jump, agility_3cone, shuttle INTO NAME test VALUE v
), results AS (
    SELECT pos, test,
           CAST(v AS DOUBLE) * CASE WHEN feed = 'yearly' AND test IN ('vertical_jump', 'broad_jump') THEN 0.0254 ELSE 1 END AS result,
           CASE WHEN feed = 'hist' THEN
                    CASE WHEN d = 'NA' THEN 'Undrafted'
                         WHEN len(string_split(d, '/')) = 4 THEN
                             coalesce(nullif(ltrim(regexp_replace(string_split(d, '/')[2], '[^0-9]', '', 'g'), '0'), ''),
                                      CASE WHEN regexp_matches(string_split(d, '/')[2], '[0-9]') THEN '0' END,
                                      regexp_replace(string_split(d, '/')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
                    END
                WHEN d = '' THEN 'Undrafted'
                WHEN len(string_split(d, '/')) >= 2 THEN regexp_replace(string_split(d, '/')[2], '[^0-9]', '', 'g')
           END AS "round"
    FROM long_rows
    WHERE pos IN ('QB', 'WR', 'TE', 'RB') AND regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
), means AS (
    SELECT pos, test, result, avg(result) OVER (PARTITION BY pos, test) AS test_mean, avg(result) OVER (PARTITION BY pos, test, "round") AS round_mean
    FROM results
), shares AS (
    SELECT pos, test, count(*) AS tested,
           CASE WHEN min(result) < max(result) THEN sum((round_mean - test_mean) ^ 2) / (sum((round_mean - test_mean) ^ 2) + sum((result - round_mean) ^ 2)) END AS share_explained
    FROM means
    GROUP BY pos, test
)
SELECT pos, test, tested, share_explained,
       CASE WHEN share_explained IS NOT NULL THEN rank() OVER (PARTITION BY pos ORDER BY share_explained DESC NULLS LAST) END AS "rank"
FROM shares
