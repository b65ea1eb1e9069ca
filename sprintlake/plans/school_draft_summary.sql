-- Per trimmed school: athletes, drafted and timed athletes and mean time.
SELECT school, CAST(COUNT(*) AS BIGINT) AS athletes,
       CAST(COUNT(*) FILTER (WHERE d <> 'NA') AS BIGINT) AS drafted,
       CAST(COUNT(t) AS BIGINT) AS timed,
       AVG(t) AS mean_40yd
FROM (
    SELECT regexp_replace(school, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS school, regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d, CASE WHEN regexp_full_match(regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS t FROM draft_history
)
GROUP BY school
