WITH ids AS (
    SELECT 'people' AS kind, nconst AS id FROM name_basics UNION ALL SELECT 'titles', tconst FROM title_basics
), claimed AS (
    SELECT crosswalk, imdb, count(*) AS row_count, count(DISTINCT QID) AS qids
    FROM (SELECT 'people' AS crosswalk, * FROM xwalk_people UNION ALL SELECT 'titles', * FROM xwalk_titles)
    WHERE imdb IS NOT NULL
    GROUP BY crosswalk, imdb
)
SELECT *,
    CASE
        WHEN EXISTS (FROM ids WHERE kind <> crosswalk AND id = imdb) THEN 'wrong_kind'
        WHEN EXISTS (FROM ids WHERE kind = crosswalk AND id = replace(replace(lower(imdb), ' ', ''), '/', ''))
            THEN 'misspelled'
        ELSE 'unknown'
    END AS reason
FROM claimed
WHERE NOT EXISTS (FROM ids WHERE kind = crosswalk AND id = imdb)
