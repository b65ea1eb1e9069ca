-- The yearly cleaner over landed combine files, fields bound by each file's own header.
WITH n AS (
    SELECT file_name, line_no, arrived_at,
           CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l0
    FROM feed_lines WHERE starts_with(file_name, 'combine_')
), t AS (
    SELECT file_name, line_no, arrived_at,
           CASE WHEN line_no = 1 AND starts_with(l0, chr(65279)) THEN substr(l0, 2) ELSE l0 END AS text
    FROM n
), h AS (
    SELECT file_name, list_transform(string_split(text, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS hf FROM t WHERE line_no = 1
), b AS (
    SELECT t.file_name, t.line_no, string_split(t.text, ',') AS f,
           list_position(h.hf, 'Player') AS ip, list_position(h.hf, 'Pos') AS ipos,
           list_position(h.hf, '40yd') AS it, list_position(h.hf, 'Drafted (tm/rnd/yr)') AS id
    FROM t JOIN h USING (file_name)
    WHERE t.line_no > 1
), v AS (
    SELECT file_name, line_no, len(f) AS nf, id,
           regexp_replace(f[ip], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS p, regexp_replace(f[ipos], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ps, regexp_replace(f[it], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tm, regexp_replace(f[id], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
    FROM b
)
SELECT file_name, line_no, p AS player, ps AS pos, CASE WHEN regexp_full_match(tm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(tm AS DOUBLE) END AS "40yd",
       CASE WHEN d = '' THEN 'Undrafted'
            WHEN len(string_split(d, '/')) >= 2 THEN regexp_replace(string_split(d, '/')[2], '[^0-9]', '', 'g')
       END AS "round"
FROM v
WHERE nf >= id AND ps IN ('QB', 'WR', 'TE', 'RB') AND tm IS NOT NULL AND tm NOT IN ('', 'N/A')
