-- Per trimmed position and draft status: athletes, timed athletes, mean and population deviation of the time.
SELECT position, status, CAST(COUNT(*) AS BIGINT) AS athletes, CAST(COUNT(t) AS BIGINT) AS timed,
       AVG(t) AS mean_40yd, STDDEV_POP(t) AS stddev_40yd
FROM (
    SELECT regexp_replace(position, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS position,
           CASE WHEN regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA' THEN 'undrafted' ELSE 'drafted' END AS status,
           CASE WHEN regexp_full_match(regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS t
    FROM draft_history
)
GROUP BY position, status
