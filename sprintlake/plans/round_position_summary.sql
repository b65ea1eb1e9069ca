-- Per draft round and position over the union of both cleaned feeds:
-- rows, and mean / population deviation / min / max / missing count of the 40-yard time.
WITH combined AS (
    SELECT "round", pos,
           CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t AS DOUBLE) END AS t40
    FROM (
        SELECT "round", pos, regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM cleaned_hist
        UNION ALL
        SELECT "round", pos, regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM cleaned_combine
    )
)
SELECT "round", pos,
       CAST(COUNT(*) AS BIGINT) AS players,
       AVG(t40) AS mean_40yd,
       STDDEV_POP(t40) AS stddev_40yd,
       MIN(t40) AS min_40yd,
       MAX(t40) AS max_40yd,
       CAST(COUNT(*) FILTER (WHERE t40 IS NULL) AS BIGINT) AS missing_values_40yd
FROM combined
GROUP BY "round", pos
