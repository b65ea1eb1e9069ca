-- Athlete rows of which an upload holds more or fewer copies than the same file's upload before it.
WITH uploads AS (
    SELECT file_name, loaded_at, lag(loaded_at) OVER (PARTITION BY file_name ORDER BY loaded_at) AS previous_loaded_at
    FROM (SELECT DISTINCT file_name, loaded_at FROM yearly_uploads)
), athletes AS (
    SELECT file_name, loaded_at,
           regexp_replace(player, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS player,
           regexp_replace(pos, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pos,
           regexp_replace(school, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS school,
           regexp_replace(college, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS college,
           regexp_replace(ht, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ht,
           regexp_replace(wt, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS wt,
           regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS forty_yd,
           regexp_replace(vertical, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS vertical,
           regexp_replace(bench, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bench,
           regexp_replace(broad_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS broad_jump,
           regexp_replace(three_cone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS three_cone,
           regexp_replace(shuttle, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS shuttle,
           regexp_replace(drafted_tm_rnd_yr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS drafted_tm_rnd_yr
    FROM yearly_uploads
), counted AS (
    SELECT file_name, loaded_at, player, pos, school, college, ht, wt, forty_yd, vertical, bench, broad_jump, three_cone, shuttle, drafted_tm_rnd_yr, count(*) AS n
    FROM athletes
    WHERE pos IS DISTINCT FROM 'Pos'
    GROUP BY ALL
), later AS (
    SELECT u.previous_loaded_at, c.* FROM counted AS c JOIN uploads AS u USING (file_name, loaded_at) WHERE u.previous_loaded_at IS NOT NULL
), earlier AS (
    SELECT u.loaded_at AS next_loaded_at, c.*
    FROM counted AS c JOIN uploads AS u ON c.file_name = u.file_name AND c.loaded_at = u.previous_loaded_at
), both_sides AS (
    SELECT coalesce(a.file_name, b.file_name) AS file_name, coalesce(a.loaded_at, b.next_loaded_at) AS loaded_at,
           coalesce(a.previous_loaded_at, b.loaded_at) AS previous_loaded_at, coalesce(a.n, 0) - coalesce(b.n, 0) AS more,
           coalesce(a.player, b.player) AS player, coalesce(a.pos, b.pos) AS pos, coalesce(a.school, b.school) AS school, coalesce(a.college, b.college) AS college, coalesce(a.ht, b.ht) AS ht, coalesce(a.wt, b.wt) AS wt, coalesce(a.forty_yd, b.forty_yd) AS forty_yd, coalesce(a.vertical, b.vertical) AS vertical, coalesce(a.bench, b.bench) AS bench, coalesce(a.broad_jump, b.broad_jump) AS broad_jump, coalesce(a.three_cone, b.three_cone) AS three_cone, coalesce(a.shuttle, b.shuttle) AS shuttle, coalesce(a.drafted_tm_rnd_yr, b.drafted_tm_rnd_yr) AS drafted_tm_rnd_yr
    FROM later AS a FULL JOIN earlier AS b
        ON a.file_name = b.file_name AND a.loaded_at = b.next_loaded_at
        AND a.player IS NOT DISTINCT FROM b.player
        AND a.pos IS NOT DISTINCT FROM b.pos
        AND a.school IS NOT DISTINCT FROM b.school
        AND a.college IS NOT DISTINCT FROM b.college
        AND a.ht IS NOT DISTINCT FROM b.ht
        AND a.wt IS NOT DISTINCT FROM b.wt
        AND a.forty_yd IS NOT DISTINCT FROM b.forty_yd
        AND a.vertical IS NOT DISTINCT FROM b.vertical
        AND a.bench IS NOT DISTINCT FROM b.bench
        AND a.broad_jump IS NOT DISTINCT FROM b.broad_jump
        AND a.three_cone IS NOT DISTINCT FROM b.three_cone
        AND a.shuttle IS NOT DISTINCT FROM b.shuttle
        AND a.drafted_tm_rnd_yr IS NOT DISTINCT FROM b.drafted_tm_rnd_yr
)
SELECT file_name, loaded_at, previous_loaded_at, CASE WHEN more > 0 THEN 'added' ELSE 'removed' END AS change, abs(more) AS copies,
       player, pos, school, college, ht, wt, forty_yd, vertical, bench, broad_jump, three_cone, shuttle, drafted_tm_rnd_yr
FROM both_sides
WHERE more <> 0
