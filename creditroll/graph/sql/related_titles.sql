WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY tconst) AS people FROM listings
), pairs AS (
    SELECT a.tconst, b.tconst AS related_tconst, count(*) AS shared_people,
        count(*) / (a.people + b.people - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.nconst = b.nconst AND a.tconst <> b.tconst
    GROUP BY a.tconst, b.tconst, a.people, b.people
    HAVING shared_people >= 2
)
SELECT tconst,
    row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, related_tconst)::INTEGER AS related_rank,
    related_tconst, shared_people, similarity
FROM pairs
QUALIFY related_rank <= 5
