WITH routed AS (
    SELECT t.tconst IS NOT NULL AS title_known, iType,
        (SELECT count(*) FROM title_categories c WHERE c.tconst = m.tconst) AS routes
    FROM mentions m LEFT JOIN typed_titles t USING (tconst)
)
SELECT title_known, iType, count(*) AS credits, count(*) FILTER (routes = 0) AS unrouted,
    count(*) FILTER (routes = 1) AS routed_once, count(*) FILTER (routes = 2) AS routed_twice
FROM routed
GROUP BY title_known, iType
