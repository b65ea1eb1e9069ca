-- Per drafting team and numeric round: drafted rows, timed rows and mean time.
SELECT team, round_no, CAST(COUNT(*) AS BIGINT) AS players, CAST(COUNT(t) AS BIGINT) AS timed, AVG(t) AS mean_40yd
FROM (
    SELECT CASE WHEN d = 'NA' THEN 'Undrafted' WHEN len(string_split(d, '/')) = 4 THEN regexp_replace(string_split(d, chr(47))[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS team, CASE WHEN len(string_split(d, '/')) = 4 AND regexp_replace(string_split(d, chr(47))[2], '[^0-9]', '', 'g') <> '' THEN TRY_CAST(regexp_replace(string_split(d, chr(47))[2], '[^0-9]', '', 'g') AS INTEGER) END AS round_no, CASE WHEN regexp_full_match(regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS t
    FROM (SELECT *, regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d FROM draft_history)
)
WHERE team IS NOT NULL AND team <> 'Undrafted' AND round_no IS NOT NULL
GROUP BY team, round_no
