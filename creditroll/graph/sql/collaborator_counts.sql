-- People with equal sets of titles are taken together, which keeps the pairs few enough to list.
WITH lists AS (
    SELECT nconst, min(nconst) OVER (PARTITION BY list(tconst ORDER BY tconst)) AS circle FROM listings GROUP BY nconst
), circle_titles AS (
    SELECT circle, tconst, count(*) AS people FROM lists JOIN listings USING (nconst) GROUP BY circle, tconst
), meetings AS (
    SELECT a.circle, b.circle AS other, b.people, count(*) AS common
    FROM circle_titles a JOIN circle_titles b USING (tconst)
    GROUP BY a.circle, b.circle, b.people
), counts AS (
    SELECT circle, max(common) AS titles, sum(people) - 1 AS collaborators,
        sum(people * common) - max(common) AS shared_credits
    FROM meetings
    GROUP BY circle
)
SELECT nconst, coalesce(titles, 0) AS titles, coalesce(collaborators, 0)::BIGINT AS collaborators,
    coalesce(shared_credits, 0)::BIGINT AS shared_credits
FROM name_basics LEFT JOIN lists USING (nconst) LEFT JOIN counts USING (circle)
