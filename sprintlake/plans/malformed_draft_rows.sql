-- Historical rows whose draft field is neither NA nor four tokens with a numeric round.
SELECT player, year, age, height, weight, sprint_40yd, vertical_jump, bench_press_reps, broad_jump, agility_3cone, shuttle, bmi, drafted_tm_rnd_yr, school, player_type, position_type, position, drafted, reason FROM (
    SELECT *,
           CASE WHEN d = 'NA' THEN NULL
                WHEN len(string_split(d, '/')) <> 4 THEN 'token_count'
                WHEN regexp_replace(string_split(d, '/')[2], '[^0-9]', '', 'g') = '' THEN 'round_not_numeric'
           END AS reason
    FROM (SELECT *, regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d FROM draft_history)
)
WHERE reason IS NOT NULL
