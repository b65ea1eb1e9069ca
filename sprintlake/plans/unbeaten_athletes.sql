-- Athletes whom nobody of the position beats in all six tests: at least as good in each and better in one. A missing result is the worst.
WITH trimmed AS (
    SELECT regexp_replace(split_part(regexp_replace(player, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS player,
           upper(regexp_replace(position, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS position,
           regexp_replace(COLUMNS('^(year|sprint_40yd|vertical_jump|bench_press_reps|broad_jump|agility_3cone|shuttle)$'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    FROM draft_history
), athletes AS (
    SELECT player, year, position,
           CASE WHEN regexp_full_match(COLUMNS('_|^shuttle$'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(COLUMNS('_|^shuttle$') AS DOUBLE) END
    FROM trimmed
), scores AS (
    SELECT DISTINCT position, coalesce(-sprint_40yd, '-inf') AS a, coalesce(vertical_jump, '-inf') AS b, coalesce(bench_press_reps, '-inf') AS c,
           coalesce(broad_jump, '-inf') AS d, coalesce(-agility_3cone, '-inf') AS e, coalesce(-shuttle, '-inf') AS f
    FROM athletes
), beaten AS (
    SELECT DISTINCT s.*
    FROM scores AS s JOIN scores AS o
      ON o.position = s.position AND o.a >= s.a AND o.b >= s.b AND o.c >= s.c AND o.d >= s.d AND o.e >= s.e AND o.f >= s.f
     AND (o.a, o.b, o.c, o.d, o.e, o.f) <> (s.a, s.b, s.c, s.d, s.e, s.f)
)
SELECT player, year, position, sprint_40yd, vertical_jump, bench_press_reps, broad_jump, agility_3cone, shuttle
FROM athletes
WHERE (position, coalesce(-sprint_40yd, '-inf'), coalesce(vertical_jump, '-inf'), coalesce(bench_press_reps, '-inf'),
       coalesce(broad_jump, '-inf'), coalesce(-agility_3cone, '-inf'), coalesce(-shuttle, '-inf')) NOT IN (SELECT (position, a, b, c, d, e, f) FROM beaten)
