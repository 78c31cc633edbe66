SELECT iType, coalesce(decade, 'Summary') AS decade, count(*) AS titles, count(DISTINCT iYear) AS years
FROM typed_titles JOIN title_decades USING (tconst)
GROUP BY GROUPING SETS ((iType, decade), (iType))
