-- Union of both cleaned feeds with the time typed as a double (NULL when not a number).
SELECT player, pos,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(t AS DOUBLE) END AS "40yd",
       "round"
FROM (
    SELECT player, pos, regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t, "round" FROM cleaned_hist
    UNION ALL
    SELECT player, pos, regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t, "round" FROM cleaned_combine
)
