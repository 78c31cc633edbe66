SELECT category, count(*) AS credits, count(QID) AS linked
FROM mentions JOIN linked_titles USING (tconst) JOIN title_categories USING (tconst)
GROUP BY category
