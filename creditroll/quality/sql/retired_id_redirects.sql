WITH editions AS (
    SELECT 'names' AS dump, is_current, nconst AS id, primaryName AS label, birthYear AS dated,
        [primaryName, birthYear, deathYear, primaryProfession, knownForTitles] AS fields
    FROM (SELECT true AS is_current, * FROM name_basics UNION ALL SELECT false, * FROM dump_name_records)
    UNION ALL
    SELECT 'titles', is_current, tconst, primaryTitle, startYear,
        [titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres]
    FROM (SELECT true AS is_current, * FROM title_basics UNION ALL SELECT false, * FROM dump_title_records)
),
present AS (FROM editions WHERE is_current),
pairs AS (
    SELECT 'names' AS dump, imdb AS id, QID FROM xwalk_people UNION SELECT 'titles', imdb, QID FROM xwalk_titles
),
retired AS (
    FROM (SELECT dump, id FROM editions UNION SELECT dump, id FROM pairs) ANTI JOIN present USING (dump, id)
    WHERE id IS NOT NULL
),
gone AS (FROM editions SEMI JOIN retired USING (dump, id)),
findings AS (
    SELECT g.dump, g.id, 1 AS precedence, 'record' AS evidence, p.id AS candidate
    FROM gone g JOIN present p ON p.dump = g.dump AND p.fields IS NOT DISTINCT FROM g.fields
    UNION
    SELECT dump, g.id, 2, 'external_id', p.id
    FROM (FROM pairs SEMI JOIN retired USING (dump, id)) g
    JOIN (FROM pairs SEMI JOIN present USING (dump, id)) p USING (dump, QID)
    UNION
    SELECT dump, g.id, 3, 'label', p.id
    FROM gone g JOIN present p USING (dump, label, dated) WHERE label <> '\N' AND dated <> '\N'
)
SELECT DISTINCT ON (dump, id) dump, id AS retired_id, if(count(candidate) = 1, min(candidate), NULL) AS current_id,
    evidence, count(candidate) AS candidates
FROM retired LEFT JOIN findings USING (dump, id)
GROUP BY dump, id, precedence, evidence
ORDER BY dump, id, precedence
