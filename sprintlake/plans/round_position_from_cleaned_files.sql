-- Round-and-position summary over landed cleaned files read with the typed schema.
WITH n AS (
    SELECT file_name, line_no, arrived_at,
           CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l0
    FROM feed_lines WHERE starts_with(file_name, 'cleaned_')
), t AS (
    SELECT file_name, line_no, arrived_at,
           CASE WHEN line_no = 1 AND starts_with(l0, chr(65279)) THEN substr(l0, 2) ELSE l0 END AS text
    FROM n
), typed AS (
    SELECT file_name, line_no,
           CASE WHEN f[1] IN ('', '\N') THEN NULL ELSE f[1] END AS player,
           CASE WHEN f[2] IN ('', '\N') THEN NULL ELSE f[2] END AS pos,
           CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(f[3] AS DOUBLE) END AS t40,
           CASE WHEN f[4] IN ('', '\N') THEN NULL ELSE f[4] END AS "round"
    FROM (SELECT file_name, line_no, string_split(text, ',') AS f FROM t WHERE line_no > 1 AND text <> '')
)
SELECT "round", pos,
       CAST(COUNT(*) AS BIGINT) AS players,
       AVG(t40) AS mean_40yd,
       STDDEV_POP(t40) AS stddev_40yd,
       MIN(t40) AS min_40yd,
       MAX(t40) AS max_40yd,
       CAST(COUNT(*) FILTER (WHERE t40 IS NULL) AS BIGINT) AS missing_values_40yd
FROM typed
GROUP BY "round", pos
