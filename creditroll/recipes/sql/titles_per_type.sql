SELECT titleType, count(*) AS titles FROM title_basics GROUP BY titleType
