SELECT tconst, startYear,
    CASE
        WHEN startYear IS NULL THEN 'absent'
        WHEN startYear = '\N' THEN 'marked'
        WHEN number IS NOT NULL THEN 'numeric'
        ELSE 'unreadable'
    END AS kind
FROM title_basics LEFT JOIN numbers ON text = startYear
