WITH spans AS (
    SELECT nconst, max(iYear)::BIGINT - min(iYear) AS span
    FROM listings JOIN typed_titles USING (tconst)
    WHERE iYear IS NOT NULL
    GROUP BY nconst
)
SELECT knownForProfession, count(*) AS people, avg(span) AS mean_span,
    list(span ORDER BY span)[(count(*) + 1) // 2] AS median_span,
    list(span ORDER BY span)[(9 * count(*) + 9) // 10] AS p90_span,
    max(span) AS max_span
FROM spans JOIN named_professions USING (nconst)
GROUP BY knownForProfession
