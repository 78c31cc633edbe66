SELECT imdb, string_agg(DISTINCT QID, ' || ' ORDER BY QID) AS QID, count(DISTINCT QID) AS qids
FROM xwalk_people
WHERE imdb IS NOT NULL
GROUP BY imdb
