SELECT nullif(nconst, 'NA') AS nconst, nullif(primaryName, 'NA') AS primaryName,
    nullif(primaryProfession, 'NA') AS primaryProfession, nullif(knownForTitles, 'NA') AS knownForTitles
FROM name_basics
