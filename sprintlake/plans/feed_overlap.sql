-- Player keys present in both cleaned feeds with row counts and whether all their rounds agree.
WITH h AS (
    SELECT regexp_replace(player, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS player, regexp_replace(pos, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pos, "round" FROM cleaned_hist
), y AS (
    SELECT regexp_replace(player, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS player, regexp_replace(pos, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pos, "round" FROM cleaned_combine
), hk AS (
    SELECT player, pos, COUNT(*) AS n FROM h GROUP BY ALL
), yk AS (
    SELECT player, pos, COUNT(*) AS n FROM y GROUP BY ALL
), both_keys AS (
    SELECT hk.player, hk.pos, hk.n AS hist_rows, yk.n AS yearly_rows
    FROM hk JOIN yk ON hk.player IS NOT DISTINCT FROM yk.player AND hk.pos IS NOT DISTINCT FROM yk.pos
), rounds AS (
    SELECT player, pos, COUNT(DISTINCT coalesce("round", chr(0) || 'null')) AS distinct_rounds
    FROM (SELECT * FROM h UNION ALL SELECT * FROM y)
    GROUP BY ALL
)
SELECT b.player, b.pos, CAST(b.hist_rows AS BIGINT) AS hist_rows, CAST(b.yearly_rows AS BIGINT) AS yearly_rows,
       r.distinct_rounds = 1 AS same_round
FROM both_keys b JOIN rounds r ON b.player IS NOT DISTINCT FROM r.player AND b.pos IS NOT DISTINCT FROM r.pos
