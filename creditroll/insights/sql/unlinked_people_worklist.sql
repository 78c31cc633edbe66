WITH marked AS (
    SELECT nconst, p.QID AS person_id, t.QID AS title_id, count(p.QID) OVER (PARTITION BY tconst) AS colleagues
    FROM listings LEFT JOIN person_ids p USING (nconst) LEFT JOIN title_ids t USING (tconst)
)
SELECT nconst, count(*) AS titles, count(title_id) AS linked_titles, sum(colleagues)::BIGINT AS linked_colleagues,
    row_number() OVER (ORDER BY count(title_id) DESC, sum(colleagues) DESC, nconst) AS priority
FROM marked
WHERE person_id IS NULL
GROUP BY nconst
HAVING linked_titles > 0
