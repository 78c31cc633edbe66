SELECT nconst, primaryName FROM name_basics WHERE NOT EXISTS (FROM xwalk_people WHERE imdb = nconst)
