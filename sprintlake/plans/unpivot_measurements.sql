-- The historical measurements in long form, one row per input row and column.
WITH long AS (
    SELECT column_name, CASE WHEN v = 'NA' THEN NULL ELSE CAST(v AS DOUBLE) END AS value
    FROM (
        SELECT unnest(['year', 'age', 'height', 'weight', 'sprint_40yd', 'vertical_jump', 'bench_press_reps', 'broad_jump', 'agility_3cone', 'shuttle', 'bmi']) AS column_name,
               unnest([regexp_replace(year, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(age, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(height, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(weight, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(vertical_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(bench_press_reps, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(broad_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(agility_3cone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(shuttle, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(bmi, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')]) AS v
        FROM draft_history
    )
)
SELECT column_name, value FROM long
