-- Per landed file: all, header, blank, short, long and well-formed lines, and arrival time.
WITH n AS (
    SELECT file_name, line_no, arrived_at,
           CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l0
    FROM feed_lines
), t AS (
    SELECT file_name, line_no, arrived_at,
           CASE WHEN line_no = 1 AND starts_with(l0, chr(65279)) THEN substr(l0, 2) ELSE l0 END AS text
    FROM n
), h AS (
    SELECT file_name, text AS header FROM t WHERE line_no = 1
), c AS (
    SELECT t.file_name, t.arrived_at, t.text, h.header,
           CASE WHEN starts_with(t.file_name, 'combine_') THEN 13 WHEN starts_with(t.file_name, 'cleaned_') THEN 4 END AS expected,
           len(string_split(t.text, ',')) AS nf
    FROM t LEFT JOIN h USING (file_name)
), k AS (
    SELECT *, coalesce(text = header, false) AS is_header FROM c
), k2 AS (
    SELECT *, NOT is_header AND text = '' AS is_blank FROM k
), k3 AS (
    SELECT *, NOT is_header AND NOT is_blank AND coalesce(nf < expected, false) AS is_short,
              NOT is_header AND NOT is_blank AND coalesce(nf > expected, false) AS is_long
    FROM k2
)
SELECT file_name,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE is_header) AS BIGINT) AS header_lines,
       CAST(COUNT(*) FILTER (WHERE is_blank) AS BIGINT) AS blank_lines,
       CAST(COUNT(*) FILTER (WHERE is_short) AS BIGINT) AS short_lines,
       CAST(COUNT(*) FILTER (WHERE is_long) AS BIGINT) AS long_lines,
       CAST(COUNT(*) FILTER (WHERE NOT is_header AND NOT is_blank AND NOT is_short AND NOT is_long) AS BIGINT) AS data_lines,
       MAX(arrived_at) AS arrived_at
FROM k3
GROUP BY file_name
