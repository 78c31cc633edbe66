SELECT * FROM typed_titles ORDER BY iYear NULLS LAST, tconst
