-- The five categorical columns trimmed and the drafting team, one row per input row.
SELECT regexp_replace(school, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS school, regexp_replace(player_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS player_type, regexp_replace(position_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS position_type, regexp_replace(position, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS position, regexp_replace(drafted, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS drafted,
       CASE WHEN d = 'NA' THEN 'Undrafted' WHEN len(string_split(d, '/')) = 4 THEN regexp_replace(string_split(d, chr(47))[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS team
FROM (SELECT *, regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d FROM draft_history)
