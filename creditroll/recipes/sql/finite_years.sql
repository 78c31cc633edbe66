SELECT tconst, startYear, CASE WHEN isfinite(lenient) THEN lenient END AS year
FROM (SELECT *, TRY_CAST(regexp_replace(startYear, '(\d)[dDfF]$', '\1') AS DOUBLE) AS lenient FROM title_basics)
