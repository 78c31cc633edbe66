SELECT nconst, primaryName, QID FROM name_basics LEFT JOIN person_ids USING (nconst) WHERE QID IS NOT NULL
