SELECT nconst, QID FROM name_basics LEFT JOIN person_ids USING (nconst) WHERE primaryProfession = '\N'
