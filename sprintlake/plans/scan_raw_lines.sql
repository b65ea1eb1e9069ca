-- Landed combine files bound by position to thirteen text columns, header lines kept as rows.
WITH n AS (
    SELECT file_name, line_no, arrived_at,
           CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l0
    FROM feed_lines WHERE starts_with(file_name, 'combine_')
), t AS (
    SELECT file_name, line_no, arrived_at,
           CASE WHEN line_no = 1 AND starts_with(l0, chr(65279)) THEN substr(l0, 2) ELSE l0 END AS text
    FROM n
)
SELECT file_name, line_no, nullif(f[1], '') AS player, nullif(f[2], '') AS pos, nullif(f[3], '') AS school, nullif(f[4], '') AS college, nullif(f[5], '') AS ht, nullif(f[6], '') AS wt, nullif(f[7], '') AS forty_yd, nullif(f[8], '') AS vertical, nullif(f[9], '') AS bench, nullif(f[10], '') AS broad_jump, nullif(f[11], '') AS three_cone, nullif(f[12], '') AS shuttle, nullif(f[13], '') AS drafted_tm_rnd_yr
FROM (SELECT file_name, line_no, string_split(text, ',') AS f FROM t WHERE text <> '')
