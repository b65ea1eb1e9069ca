-- Percentile of every athlete's test results among the position (signed so that higher is better), and their mean.
WITH results AS (
    SELECT regexp_replace(split_part(regexp_replace(player, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS player, regexp_replace(year, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year,
           upper(regexp_replace(position, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS position,
           -(CASE WHEN regexp_full_match(regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS sprint_40yd,
           -(CASE WHEN regexp_full_match(regexp_replace(agility_3cone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(agility_3cone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS agility_3cone,
           -(CASE WHEN regexp_full_match(regexp_replace(shuttle, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(shuttle, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS shuttle,
           (CASE WHEN regexp_full_match(regexp_replace(vertical_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(vertical_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS vertical_jump,
           (CASE WHEN regexp_full_match(regexp_replace(broad_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(broad_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS broad_jump,
           (CASE WHEN regexp_full_match(regexp_replace(bench_press_reps, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(bench_press_reps, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END) AS bench_press_reps
    FROM draft_history
), percentiles AS (
    SELECT player, year, position,
           CASE WHEN sprint_40yd IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY position ORDER BY sprint_40yd NULLS LAST) - 1 + count(*) OVER (PARTITION BY position, sprint_40yd) / 2) / count(sprint_40yd) OVER (PARTITION BY position) END AS sprint_40yd_pct,
           CASE WHEN agility_3cone IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY position ORDER BY agility_3cone NULLS LAST) - 1 + count(*) OVER (PARTITION BY position, agility_3cone) / 2) / count(agility_3cone) OVER (PARTITION BY position) END AS agility_3cone_pct,
           CASE WHEN shuttle IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY position ORDER BY shuttle NULLS LAST) - 1 + count(*) OVER (PARTITION BY position, shuttle) / 2) / count(shuttle) OVER (PARTITION BY position) END AS shuttle_pct,
           CASE WHEN vertical_jump IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY position ORDER BY vertical_jump NULLS LAST) - 1 + count(*) OVER (PARTITION BY position, vertical_jump) / 2) / count(vertical_jump) OVER (PARTITION BY position) END AS vertical_jump_pct,
           CASE WHEN broad_jump IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY position ORDER BY broad_jump NULLS LAST) - 1 + count(*) OVER (PARTITION BY position, broad_jump) / 2) / count(broad_jump) OVER (PARTITION BY position) END AS broad_jump_pct,
           CASE WHEN bench_press_reps IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY position ORDER BY bench_press_reps NULLS LAST) - 1 + count(*) OVER (PARTITION BY position, bench_press_reps) / 2) / count(bench_press_reps) OVER (PARTITION BY position) END AS bench_press_reps_pct
    FROM results
), counted AS (
    SELECT *, CAST(sprint_40yd_pct IS NOT NULL AS INTEGER) + CAST(agility_3cone_pct IS NOT NULL AS INTEGER) + CAST(shuttle_pct IS NOT NULL AS INTEGER) + CAST(vertical_jump_pct IS NOT NULL AS INTEGER) + CAST(broad_jump_pct IS NOT NULL AS INTEGER) + CAST(bench_press_reps_pct IS NOT NULL AS INTEGER) AS tests
    FROM percentiles
)
SELECT player, year, position, sprint_40yd_pct, agility_3cone_pct, shuttle_pct, vertical_jump_pct, broad_jump_pct, bench_press_reps_pct, tests,
       CASE WHEN tests > 0 THEN (coalesce(sprint_40yd_pct, 0) + coalesce(agility_3cone_pct, 0) + coalesce(shuttle_pct, 0) + coalesce(vertical_jump_pct, 0) + coalesce(broad_jump_pct, 0) + coalesce(bench_press_reps_pct, 0)) / tests END AS score
FROM counted
