SELECT tconst, unnest(coalesce(string_split(genres, ','), [NULL])) AS genre FROM title_basics
