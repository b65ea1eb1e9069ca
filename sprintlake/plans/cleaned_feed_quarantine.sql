-- Cleaned rows the analysis cannot use, with their feed and the first failing check.
SELECT feed, player, pos, forty_yd, "round", reason FROM (
    SELECT *,
           CASE WHEN forty_yd IS NOT NULL AND regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> 'NA'
                     AND NOT coalesce(regexp_full_match(regexp_replace(forty_yd, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) THEN 'bad_time'
                WHEN pos IS NULL OR pos NOT IN ('QB', 'WR', 'TE', 'RB') THEN 'bad_pos'
                WHEN "round" IS NULL OR "round" NOT IN ('1', '2', '3', '4', '5', '6', '7', 'Undrafted') THEN 'bad_round'
           END AS reason
    FROM (
        SELECT 'historical' AS feed, player, pos, forty_yd, "round" FROM cleaned_hist
        UNION ALL
        SELECT 'yearly' AS feed, player, pos, forty_yd, "round" FROM cleaned_combine
    )
)
WHERE reason IS NOT NULL
