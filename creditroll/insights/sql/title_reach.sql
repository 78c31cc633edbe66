WITH audience AS (
    SELECT tconst, count(*) AS people, count(QID) AS linked_people, count(*) FILTER (titles = 1) AS sole_title_people
    FROM (SELECT *, count(*) OVER (PARTITION BY nconst) AS titles FROM listings) LEFT JOIN person_ids USING (nconst)
    GROUP BY tconst
), trades AS (
    SELECT tconst, count(*) AS professions,
        first(knownForProfession ORDER BY holders DESC, knownForProfession) AS top_profession
    FROM (
        SELECT tconst, knownForProfession, count(*) AS holders
        FROM listings JOIN named_professions USING (nconst)
        GROUP BY tconst, knownForProfession
    )
    GROUP BY tconst
)
SELECT audience.*, coalesce(professions, 0) AS professions, top_profession FROM audience LEFT JOIN trades USING (tconst)
