SELECT knownForProfession, count(DISTINCT [QID]) AS id_sets
FROM profession_tokens LEFT JOIN person_ids USING (nconst)
GROUP BY knownForProfession
