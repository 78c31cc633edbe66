SELECT * FROM linked_titles
