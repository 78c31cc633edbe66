WITH
-- Every text of a number column that is a decimal number, with its value as an int.
numbers AS (
    SELECT text, TRY_CAST(trunc(TRY_CAST(regexp_replace(text, '\.\d+ *$', '.0') AS DOUBLE)) AS INTEGER) AS number
    FROM (
        SELECT unnest([isAdult, startYear, endYear, runtimeMinutes]) AS text FROM title_basics
        UNION SELECT unnest([isAdult, startYear]) FROM title_changes
        UNION SELECT unnest([birthYear, deathYear]) FROM name_basics
        UNION SELECT trim(unnest(string_split(line_text, chr(9))[5:6]), ' ') FROM title_dump_lines
    )
    WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
),
person_ids AS (
    SELECT imdb AS nconst, string_agg(DISTINCT QID, ' || ' ORDER BY QID) AS QID
    FROM xwalk_people WHERE imdb IS NOT NULL AND QID IS NOT NULL GROUP BY imdb
),
title_ids AS (
    SELECT imdb AS tconst, string_agg(DISTINCT QID, ' || ' ORDER BY QID) AS QID
    FROM xwalk_titles WHERE imdb IS NOT NULL AND QID IS NOT NULL GROUP BY imdb
),
typed_titles AS (
    SELECT tconst, titleType AS iType, y.number AS iYear, a.number AS isAdult
    FROM title_basics t LEFT JOIN numbers y ON y.text = t.startYear LEFT JOIN numbers a ON a.text = t.isAdult
),
linked_titles AS (
    SELECT * FROM typed_titles LEFT JOIN title_ids USING (tconst)
),
-- The category of each title type. Adult titles are in the category isAdult as well.
type_categories (iType, category) AS (
    VALUES ('tvEpisode', 'TV'), ('tvSeries', 'TV'), ('tvShort', 'TV'), ('tvMiniSeries', 'TV'), ('tvSpecial', 'TV'),
        ('tvMovie', 'TV'), ('tvPilot', 'TV'), ('videoGame', 'VideoGames'), ('short', 'Shorts'), ('video', 'Videos'),
        ('movie', 'Movies')
),
title_categories AS (
    SELECT tconst, category FROM typed_titles JOIN type_categories USING (iType)
    UNION ALL SELECT tconst, 'isAdult' FROM typed_titles WHERE isAdult = 1
),
mentions AS (
    SELECT nconst, unnest(string_split(knownForTitles, ',')) AS tconst FROM name_basics WHERE knownForTitles <> '\N'
),
distinct_credits AS (
    SELECT * FROM (SELECT DISTINCT * FROM mentions) LEFT JOIN typed_titles USING (tconst)
),
listings AS (
    SELECT DISTINCT nconst, tconst FROM mentions JOIN title_basics USING (tconst)
),
profession_tokens AS (
    SELECT nconst, unnest(coalesce(string_split(primaryProfession, ','), [NULL])) AS knownForProfession
    FROM name_basics
),
named_professions AS (
    SELECT DISTINCT * FROM profession_tokens WHERE knownForProfession NOT IN ('', '\N')
),
-- The percentage is rounded half to even on its shortest decimal form.
coverage AS (
    SELECT knownForProfession, n, nQID,
        (CASE WHEN hundredths % 2 = 0.5 THEN floor(hundredths) ELSE round(hundredths) END)::DOUBLE / 100 AS per_nQID
    FROM (
        SELECT knownForProfession, count(*) AS n, count(DISTINCT nconst) FILTER (QID IS NOT NULL) AS nQID,
            (nQID / n * 100)::VARCHAR::DECIMAL(28, 24) * 100 AS hundredths
        FROM profession_tokens LEFT JOIN person_ids USING (nconst)
        GROUP BY knownForProfession
    )
),
profiles AS (
    SELECT nconst, count(*) AS content, min(iYear) AS minReleaseYear, max(iYear) AS maxReleaseYear,
        count(*) FILTER (isAdult = 1) > 0 AS anyAdult,
        count(*) FILTER (category = 'TV') > 0 AS anyTV,
        count(*) FILTER (category = 'VideoGames') > 0 AS anyGame,
        count(*) FILTER (category = 'Shorts') > 0 AS anyShort,
        count(*) FILTER (category = 'Movies') > 0 AS anyFilm,
        count(*) FILTER (category = 'Videos') > 0 AS anyVideo,
        string_agg(coalesce(iYear::VARCHAR, 'NA'), ',' ORDER BY iYear NULLS LAST) AS iYears,
        min(QID) AS QID
    FROM distinct_credits LEFT JOIN type_categories USING (iType) LEFT JOIN person_ids USING (nconst)
    GROUP BY nconst
),
members AS (
    SELECT * FROM profession_tokens JOIN profiles USING (nconst)
),
-- The profession report's measures; content is null in subtotals.
member_measures AS (
    SELECT knownForProfession, content, count(DISTINCT nconst) AS people, sum(titles)::BIGINT AS credits,
        count(DISTINCT [QID]) AS in_wikidata,
        min(minReleaseYear) AS minReleaseYear, max(maxReleaseYear) AS maxReleaseYear,
        count(*) FILTER (anyAdult) AS anyAdult, count(*) FILTER (anyTV) AS anyTV,
        count(*) FILTER (anyGame) AS anyGame, count(*) FILTER (anyShort) AS anyShort,
        count(*) FILTER (anyFilm) AS anyFilm, count(*) FILTER (anyVideo) AS anyVideo
    FROM (SELECT *, content AS titles FROM members)
    GROUP BY GROUPING SETS ((knownForProfession, content), (knownForProfession))
),
title_decades AS (
    SELECT tconst, coalesce((floor(iYear / 10) * 10)::BIGINT::VARCHAR, 'NA') AS decade FROM typed_titles
),
-- People and titles once each id's latest edit has been applied.
edited_names AS (
    SELECT *, NULL::BIGINT AS change_id FROM name_basics ANTI JOIN name_changes USING (nconst)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, received_at, change_type)
    FROM (SELECT DISTINCT ON (nconst) * FROM name_changes ORDER BY nconst, changed_at DESC, change_id DESC)
    WHERE change_type <> 'delete'
),
edited_titles AS (
    SELECT * FROM typed_titles ANTI JOIN title_changes USING (tconst)
    UNION ALL
    SELECT tconst, titleType, y.number, a.number
    FROM (SELECT DISTINCT ON (tconst) * FROM title_changes ORDER BY tconst, changed_at DESC, change_id DESC) t
    LEFT JOIN numbers y ON y.text = t.startYear LEFT JOIN numbers a ON a.text = t.isAdult
    WHERE change_type <> 'delete'
),
-- The cleaned fields of every record line of the archived dumps, and the records that have one version per id.
dump_fields AS (
    SELECT dump, [nullif(nullif(trim(field, ' '), ''), 'NA') FOR field IN string_split(line_text, chr(9))] AS f
    FROM (SELECT 'names' AS dump, * FROM name_dump_lines UNION ALL SELECT 'titles', * FROM title_dump_lines)
    WHERE line_no <> 1 AND trim(line_text, ' ' || chr(9)) <> ''
),
dump_name_records AS (
    SELECT f[1] AS nconst, f[2] AS primaryName, f[3] AS birthYear, f[4] AS deathYear, f[5] AS primaryProfession,
        f[6] AS knownForTitles
    FROM dump_fields WHERE dump = 'names'
),
dump_title_records AS (
    SELECT f[1] AS tconst, f[2] AS titleType, f[3] AS primaryTitle, f[4] AS originalTitle, f[5] AS isAdult,
        f[6] AS startYear, f[7] AS endYear, f[8] AS runtimeMinutes, f[9] AS genres
    FROM dump_fields WHERE dump = 'titles'
),
dump_names AS (
    SELECT * FROM (SELECT DISTINCT * FROM dump_name_records WHERE nconst IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY nconst) = 1
),
dump_titles AS (
    SELECT * FROM (SELECT DISTINCT * FROM dump_title_records WHERE tconst IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY tconst) = 1
),
typed_dump_titles AS (
    SELECT tconst, titleType AS iType, y.number AS iYear, a.number AS isAdult
    FROM dump_titles t LEFT JOIN numbers y ON y.text = t.startYear LEFT JOIN numbers a ON a.text = t.isAdult
)
