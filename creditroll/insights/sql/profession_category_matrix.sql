SELECT knownForProfession, count(DISTINCT tconst) AS titles,
    nullif(count(DISTINCT tconst) FILTER (category = 'TV'), 0) AS TV,
    nullif(count(DISTINCT tconst) FILTER (category = 'VideoGames'), 0) AS VideoGames,
    nullif(count(DISTINCT tconst) FILTER (category = 'Shorts'), 0) AS Shorts,
    nullif(count(DISTINCT tconst) FILTER (category = 'Videos'), 0) AS Videos,
    nullif(count(DISTINCT tconst) FILTER (category = 'Movies'), 0) AS Movies,
    nullif(count(DISTINCT tconst) FILTER (category = 'isAdult'), 0) AS isAdult
FROM listings JOIN named_professions USING (nconst) LEFT JOIN title_categories USING (tconst)
GROUP BY knownForProfession
