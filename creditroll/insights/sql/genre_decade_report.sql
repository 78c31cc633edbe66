WITH title_genres AS (
    SELECT DISTINCT tconst, unnest(coalesce(string_split(genres, ','), [NULL])) AS genre FROM title_basics
)
SELECT genre, coalesce(decade, 'Summary') AS decade, count(DISTINCT tconst) AS titles, count(nconst) AS credits,
    count(DISTINCT nconst) AS people
FROM title_genres JOIN title_decades USING (tconst) LEFT JOIN listings USING (tconst)
GROUP BY GROUPING SETS ((genre, decade), (genre))
