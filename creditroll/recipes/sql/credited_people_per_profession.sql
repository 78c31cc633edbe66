SELECT knownForProfession, count(DISTINCT nconst) FILTER (knownForTitles <> '\N') AS people
FROM profession_tokens JOIN name_basics USING (nconst)
GROUP BY knownForProfession
