SELECT * FROM title_basics
