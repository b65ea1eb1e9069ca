-- Rows and header rows of each yearly input and (combine_year NULL) of their union.
SELECT CAST(combine_year AS INTEGER) AS combine_year, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE pos = 'Pos' AND player IN ('Player', chr(65279) || 'Player')) AS BIGINT) AS header_rows
FROM combine_yearly
GROUP BY ROLLUP (combine_year)
