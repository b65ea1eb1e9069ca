-- Profile of the yearly test columns over all combine years, header rows excluded.
WITH long AS (
    SELECT column_name, CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(v AS DOUBLE) END AS value
    FROM (
        SELECT unnest(['wt', 'forty_yd', 'vertical', 'bench', 'broad_jump', 'three_cone', 'shuttle']) AS column_name,
               unnest([regexp_replace(wt, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(vertical, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(bench, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(broad_jump, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(three_cone, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), regexp_replace(shuttle, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')]) AS v
        FROM combine_yearly
        WHERE regexp_replace(pos, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IS DISTINCT FROM 'Pos'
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
           CAST(COUNT(value) AS BIGINT) AS present,
           coalesce(AVG(value), 0.0) AS mean,
           MEDIAN(value) AS median,
           STDDEV_POP(value) AS stddev
    FROM long GROUP BY column_name
)
SELECT s.column_name, s.present, s.mean, s.median, m.mode, s.stddev
FROM stats s LEFT JOIN mode m ON s.column_name IS NOT DISTINCT FROM m.column_name
