SELECT nconst, tconst, iType, iYear, isAdult, QID FROM mentions LEFT JOIN linked_titles USING (tconst)
