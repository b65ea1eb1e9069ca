-- The ten fastest timed rows per trimmed position, ties at the cut kept.
SELECT position, "rank", player, sprint_40yd, year FROM (
    SELECT position, player, sprint_40yd, year,
           CAST(rank() OVER (PARTITION BY position ORDER BY sprint_40yd) AS INTEGER) AS "rank"
    FROM (
        SELECT regexp_replace(position, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS position,
               regexp_replace(split_part(regexp_replace(player, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS player,
               CASE WHEN regexp_full_match(regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS sprint_40yd,
               regexp_replace(year, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year
        FROM draft_history
    )
    WHERE sprint_40yd IS NOT NULL
)
WHERE "rank" <= 10
