SELECT tconst, primaryTitle, nullif(count(nconst), 0) AS mentions
FROM title_basics LEFT JOIN mentions USING (tconst)
GROUP BY tconst, primaryTitle
