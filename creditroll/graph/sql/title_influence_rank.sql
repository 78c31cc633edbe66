WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS neighbours
    FROM (
        SELECT 'p' || nconst AS node, 't' || tconst AS neighbour FROM listings
        UNION ALL SELECT 't' || tconst, 'p' || nconst FROM listings
    )
), scores (node, iteration, score) AS (
    SELECT DISTINCT node, 0, 1::DOUBLE FROM edges
    UNION ALL
    SELECT neighbour, iteration + 1, 0.15 + 0.85 * sum(score / neighbours)
    FROM scores JOIN edges USING (node)
    WHERE iteration < 20
    GROUP BY neighbour, iteration
)
SELECT tconst, count(*) AS people, score
FROM listings JOIN scores ON node = 't' || tconst AND iteration = 20
GROUP BY tconst, score
