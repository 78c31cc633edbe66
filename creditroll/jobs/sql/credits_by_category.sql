SELECT category, nconst, tconst, iType, iYear, isAdult, QID
FROM mentions JOIN linked_titles USING (tconst) JOIN title_categories USING (tconst)
