-- The exported text line of every yearly row: thirteen fields, unquoted, NULL as \N.
SELECT concat_ws(',', coalesce(player, '\N'), coalesce(pos, '\N'), coalesce(school, '\N'), coalesce(college, '\N'), coalesce(ht, '\N'), coalesce(wt, '\N'), coalesce(forty_yd, '\N'), coalesce(vertical, '\N'), coalesce(bench, '\N'), coalesce(broad_jump, '\N'), coalesce(three_cone, '\N'), coalesce(shuttle, '\N'), coalesce(drafted_tm_rnd_yr, '\N')) AS line
FROM combine_yearly
