SELECT iType, coalesce(decade, 'Summary') AS decade, count(*) AS titles, count(QID) AS linked,
    count(*) FILTER (is_listed) AS listed, count(*) FILTER (is_listed AND QID IS NULL) AS listed_unlinked,
    count(QID) / count(*) * 100 AS linked_percent
FROM (SELECT *, tconst IN (SELECT tconst FROM listings) AS is_listed FROM linked_titles)
JOIN title_decades USING (tconst)
GROUP BY GROUPING SETS ((iType, decade), (iType))
