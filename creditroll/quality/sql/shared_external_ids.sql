SELECT QID, count(DISTINCT imdb) FILTER (is_person) AS people, count(DISTINCT imdb) FILTER (NOT is_person) AS titles,
    min(imdb) AS first_imdb, max(imdb) AS last_imdb
FROM (SELECT true AS is_person, * FROM xwalk_people UNION ALL SELECT false, * FROM xwalk_titles)
WHERE QID IS NOT NULL
GROUP BY QID
HAVING people + titles >= 2
