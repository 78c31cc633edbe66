SELECT 'person' AS kind, nconst AS record_id, primaryName AS label, NULL AS iType FROM name_basics
UNION ALL
SELECT 'title', tconst, primaryTitle, titleType FROM title_basics
