SELECT tconst, iType, iYear, isAdult, QID FROM linked_titles
