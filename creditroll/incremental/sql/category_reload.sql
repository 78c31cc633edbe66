SELECT category, nconst, tconst, iYear
FROM mentions JOIN typed_titles USING (tconst) JOIN title_categories USING (tconst)
WHERE category <> 'Movies'
UNION ALL
SELECT 'Movies', nconst, tconst, iYear FROM mentions JOIN edited_titles USING (tconst) WHERE iType = 'movie'
