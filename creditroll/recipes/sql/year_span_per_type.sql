SELECT iType, min(iYear) AS minReleaseYear, max(iYear) AS maxReleaseYear FROM typed_titles GROUP BY iType
