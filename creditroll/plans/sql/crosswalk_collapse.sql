SELECT crosswalk, imdb, string_agg(DISTINCT QID, ' || ' ORDER BY QID) AS QID
FROM (SELECT 'people' AS crosswalk, imdb, QID FROM xwalk_people UNION ALL SELECT 'titles', imdb, QID FROM xwalk_titles)
GROUP BY crosswalk, imdb
