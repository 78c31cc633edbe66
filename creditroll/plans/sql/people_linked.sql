SELECT nconst, primaryName, primaryProfession, knownForTitles, QID
FROM name_basics LEFT JOIN person_ids USING (nconst)
