SELECT knownForProfession, count(*) AS n, count(DISTINCT nconst) FILTER (QID IS NOT NULL) AS nQID,
    nQID / n * 100 AS linked_percent
FROM (
    SELECT nconst, unnest(coalesce(string_split(primaryProfession, ','), [NULL])) AS knownForProfession
    FROM edited_names
)
LEFT JOIN person_ids USING (nconst)
GROUP BY knownForProfession
