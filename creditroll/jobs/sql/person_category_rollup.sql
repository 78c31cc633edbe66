SELECT category, nconst, count(*) AS content, count(DISTINCT QID) AS contentQID,
    min(iYear) AS minReleaseYear, max(iYear) AS maxReleaseYear
FROM listings JOIN linked_titles USING (tconst) JOIN title_categories USING (tconst)
GROUP BY category, nconst
