-- Mean, exact median, smallest most frequent value and population deviation of each historical measurement.
WITH long AS (
    SELECT column_name, CASE WHEN v = 'NA' THEN NULL ELSE CAST(v AS DOUBLE) END AS value
    FROM (
        SELECT unnest(['year', 'age', 'height', 'weight', 'sprint_40yd', 'vertical_jump', 'bench_press_reps', 'broad_jump', 'agility_3cone', 'shuttle', 'bmi']) AS column_name,
               unnest([regexp_replace(year, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(age, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(height, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(weight, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(sprint_40yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(vertical_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(bench_press_reps, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(broad_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(agility_3cone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(shuttle, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(bmi, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')]) AS v
        FROM draft_history
    )
),
freq AS (
    SELECT column_name, value, COUNT(*) AS n FROM long WHERE value IS NOT NULL GROUP BY column_name, value
), mode AS (
    SELECT column_name, value AS mode FROM (
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rn FROM freq
    ) WHERE rn = 1
), stats AS (
    SELECT column_name,
           coalesce(AVG(value), 0.0) AS mean,
           MEDIAN(value) AS median,
           STDDEV_POP(value) AS stddev
    FROM long GROUP BY column_name
)
SELECT s.column_name, s.mean, s.median, m.mode, s.stddev
FROM stats s LEFT JOIN mode m ON s.column_name IS NOT DISTINCT FROM m.column_name
