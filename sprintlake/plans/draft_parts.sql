-- Each distinct trimmed draft value with its row count, team, numeric round and overall pick.
SELECT d AS drafted_tm_rnd_yr, CAST(COUNT(*) AS BIGINT) AS row_count,
       CASE WHEN d = 'NA' THEN 'Undrafted' WHEN len(string_split(d, '/')) = 4 THEN regexp_replace(string_split(d, chr(47))[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS team,
       CASE WHEN len(string_split(d, '/')) = 4 AND regexp_replace(string_split(d, chr(47))[2], '[^0-9]', '', 'g') <> '' THEN TRY_CAST(regexp_replace(string_split(d, chr(47))[2], '[^0-9]', '', 'g') AS INTEGER) END AS round_no,
       CASE WHEN len(string_split(d, '/')) = 4 AND regexp_replace(string_split(d, chr(47))[3], '[^0-9]', '', 'g') <> '' THEN TRY_CAST(regexp_replace(string_split(d, chr(47))[3], '[^0-9]', '', 'g') AS INTEGER) END AS overall_pick
FROM (SELECT regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d FROM draft_history)
GROUP BY d
