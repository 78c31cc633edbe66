SELECT DISTINCT nconst, knownForProfession FROM profession_tokens
