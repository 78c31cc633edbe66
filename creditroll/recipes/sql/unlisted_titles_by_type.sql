SELECT titleType, count(*) AS titles,
    nullif(count(*) FILTER (tconst NOT IN (SELECT tconst FROM mentions)), 0) AS unlisted
FROM title_basics
GROUP BY titleType
