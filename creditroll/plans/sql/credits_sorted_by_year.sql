SELECT row_number() OVER (ORDER BY iYear NULLS LAST, nconst, tconst) AS sort_position, iYear, nconst, tconst
FROM mentions LEFT JOIN typed_titles USING (tconst)
