SELECT titleType, coalesce(sum(number), 0)::BIGINT AS minutes
FROM title_basics LEFT JOIN numbers ON text = runtimeMinutes
GROUP BY titleType
