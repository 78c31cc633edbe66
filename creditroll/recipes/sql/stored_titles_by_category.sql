SELECT category, linked_titles.* FROM linked_titles JOIN title_categories USING (tconst)
