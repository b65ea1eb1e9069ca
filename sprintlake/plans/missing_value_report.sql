-- Per historical column: rows, NA tokens, empty values and NULLs.
SELECT 'player' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(player, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(player, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE player IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'year' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(year, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(year, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'age' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(age, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(age, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'height' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(height, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(height, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE height IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'weight' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(weight, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(weight, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE weight IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'sprint_40yd' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE sprint_40yd IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'vertical_jump' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(vertical_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(vertical_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE vertical_jump IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'bench_press_reps' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(bench_press_reps, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(bench_press_reps, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE bench_press_reps IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'broad_jump' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(broad_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(broad_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE broad_jump IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'agility_3cone' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(agility_3cone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(agility_3cone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE agility_3cone IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'shuttle' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(shuttle, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(shuttle, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE shuttle IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'bmi' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(bmi, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(bmi, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE bmi IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'drafted_tm_rnd_yr' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE drafted_tm_rnd_yr IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'school' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(school, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(school, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE school IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'player_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(player_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(player_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE player_type IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'position_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(position_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(position_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE position_type IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'position' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(position, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(position, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE position IS NULL) AS BIGINT) AS null_values FROM draft_history
UNION ALL
SELECT 'drafted' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE regexp_replace(drafted, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'NA') AS BIGINT) AS na_values, CAST(COUNT(*) FILTER (WHERE regexp_replace(drafted, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS BIGINT) AS empty_values, CAST(COUNT(*) FILTER (WHERE drafted IS NULL) AS BIGINT) AS null_values FROM draft_history
