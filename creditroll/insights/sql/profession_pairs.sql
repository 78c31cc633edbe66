WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY knownForProfession) AS holders FROM named_professions
)
SELECT a.knownForProfession AS profession_a, b.knownForProfession AS profession_b, count(*) AS people,
    a.holders AS people_a, b.holders AS people_b,
    count(*) * (SELECT count(DISTINCT nconst) FROM held) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.nconst = b.nconst AND a.knownForProfession < b.knownForProfession
GROUP BY a.knownForProfession, b.knownForProfession, a.holders, b.holders
