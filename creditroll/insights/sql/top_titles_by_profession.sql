SELECT knownForProfession,
    row_number() OVER (PARTITION BY knownForProfession ORDER BY count(*) DESC, tconst)::INTEGER AS title_rank,
    tconst, primaryTitle, count(*) AS people
FROM listings JOIN named_professions USING (nconst) JOIN title_basics USING (tconst)
GROUP BY knownForProfession, tconst, primaryTitle
QUALIFY title_rank <= 10
