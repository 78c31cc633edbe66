SELECT iYear, string_agg(DISTINCT iType, ' || ' ORDER BY iType) AS types FROM typed_titles GROUP BY iYear
