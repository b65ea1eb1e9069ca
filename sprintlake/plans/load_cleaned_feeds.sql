-- Row counts of each cleaned feed and of their union.
SELECT 'historical' AS feed, CAST(COUNT(*) AS BIGINT) AS row_count FROM cleaned_hist
UNION ALL
SELECT 'yearly', CAST(COUNT(*) AS BIGINT) FROM cleaned_combine
UNION ALL
SELECT 'combined', CAST((SELECT COUNT(*) FROM cleaned_hist) + (SELECT COUNT(*) FROM cleaned_combine) AS BIGINT)
