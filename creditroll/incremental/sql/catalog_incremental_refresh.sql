WITH careers AS (
    SELECT nconst, count(*) AS titles, count(*) AS title_count, min(iYear) AS first_year, max(iYear) AS last_year,
        bool_or(isAdult = 1) AS adult, list(category) AS categories
    FROM (
        SELECT DISTINCT nconst, unnest(string_split(knownForTitles, ',')) AS tconst
        FROM edited_names WHERE knownForTitles <> '\N'
    )
    LEFT JOIN edited_titles USING (tconst) LEFT JOIN type_categories USING (iType)
    GROUP BY nconst
)
SELECT knownForProfession, coalesce(title_count::VARCHAR, 'Summary') AS content, count(DISTINCT nconst) AS people,
    sum(titles)::BIGINT AS credits, count(DISTINCT [QID]) AS in_wikidata,
    min(first_year) AS minReleaseYear, max(last_year) AS maxReleaseYear,
    count(*) FILTER (adult) AS anyAdult,
    count(*) FILTER (list_contains(categories, 'TV')) AS anyTV,
    count(*) FILTER (list_contains(categories, 'VideoGames')) AS anyGame,
    count(*) FILTER (list_contains(categories, 'Shorts')) AS anyShort,
    count(*) FILTER (list_contains(categories, 'Movies')) AS anyFilm,
    count(*) FILTER (list_contains(categories, 'Videos')) AS anyVideo
FROM (
    SELECT nconst, unnest(coalesce(string_split(primaryProfession, ','), [NULL])) AS knownForProfession
    FROM edited_names
)
JOIN careers USING (nconst) LEFT JOIN person_ids USING (nconst)
GROUP BY GROUPING SETS ((knownForProfession, title_count), (knownForProfession))
