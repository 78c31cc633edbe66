SELECT nconst, QID, knownForProfession FROM profession_tokens LEFT JOIN person_ids USING (nconst)
