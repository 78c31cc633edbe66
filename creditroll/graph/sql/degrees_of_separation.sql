WITH RECURSIVE reached (nconst, degree, via_tconst) USING KEY (nconst) AS (
    SELECT nconst, 0, tconst FROM listings
    WHERE tconst = (SELECT tconst FROM listings GROUP BY tconst ORDER BY count(*) DESC, tconst LIMIT 1)
    UNION ALL
    SELECT nconst, degree + 1, min(tconst)
    FROM (SELECT DISTINCT tconst, degree FROM reached JOIN listings USING (nconst))
    JOIN listings USING (tconst) ANTI JOIN recurring.reached USING (nconst)
    GROUP BY nconst, degree
)
SELECT nconst, degree, via_tconst FROM name_basics LEFT JOIN reached USING (nconst)
