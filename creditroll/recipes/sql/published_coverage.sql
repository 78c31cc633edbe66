SELECT * REPLACE (nullif(knownForProfession, 'NA') AS knownForProfession) FROM coverage
