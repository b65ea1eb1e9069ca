-- One-way analysis of variance of 40-yard times by draft round, per position.
WITH c AS (
    SELECT pos, "round", regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f
    FROM (SELECT pos, "round", forty_yd FROM cleaned_hist UNION ALL SELECT pos, "round", forty_yd FROM cleaned_combine)
), timed AS (
    SELECT pos, "round", CAST(f AS DOUBLE) AS t
    FROM c
    WHERE regexp_full_match(f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
), means AS (
    SELECT pos, "round", t, avg(t) OVER (PARTITION BY pos) AS pos_mean, avg(t) OVER (PARTITION BY pos, "round") AS round_mean,
           max(t) OVER (PARTITION BY pos, "round") > min(t) OVER (PARTITION BY pos, "round") AS differ
    FROM timed
), sums AS (
    SELECT pos, count(*) AS timed, count(DISTINCT coalesce("round", 'no round')) AS rounds,
           sum((round_mean - pos_mean) ^ 2) AS between_ss, sum((t - round_mean) ^ 2) AS within_ss,
           min(t) < max(t) AS differ, bool_or(differ) AS differ_within
    FROM means
    GROUP BY pos
)
SELECT pos, timed, rounds, between_ss, within_ss,
       CASE WHEN differ THEN between_ss / (between_ss + within_ss) END AS share_explained,
       CASE WHEN rounds > 1 AND differ_within THEN (between_ss / (rounds - 1)) / (within_ss / (timed - rounds)) END AS f_statistic
FROM sums
