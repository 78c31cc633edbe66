SELECT * FROM title_basics WHERE titleType = 'movie'
