-- Every line of each yearly file's latest upload.
SELECT file_name, line_no, player, pos, school, college, ht, wt, forty_yd, vertical, bench, broad_jump, three_cone,
       shuttle, drafted_tm_rnd_yr, combine_year, loaded_at
FROM yearly_uploads AS u
WHERE loaded_at = (SELECT max(loaded_at) FROM yearly_uploads AS v WHERE v.file_name = u.file_name)
