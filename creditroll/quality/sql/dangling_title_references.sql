SELECT m.tconst AS token, count(*) AS mentions, count(DISTINCT nconst) AS people, min(nconst) AS first_nconst,
    r.tconst AS repaired_tconst
FROM (SELECT * FROM mentions ANTI JOIN title_basics USING (tconst)) m
LEFT JOIN title_basics r ON r.tconst = lower(trim(m.tconst, ' '))
GROUP BY m.tconst, r.tconst
