SELECT 'people' AS crosswalk, imdb, QID FROM xwalk_people UNION ALL SELECT 'titles', imdb, QID FROM xwalk_titles
