WITH rebuilt AS (
    SELECT *
    FROM (
        SELECT DISTINCT nconst, unnest(string_split(knownForTitles, ',')) AS tconst
        FROM edited_names WHERE knownForTitles <> '\N'
    )
    LEFT JOIN edited_titles USING (tconst)
)
SELECT nconst, tconst, 'insert' AS action, iType, iYear, isAdult
FROM rebuilt ANTI JOIN distinct_credits USING (nconst, tconst)
UNION ALL
SELECT nconst, tconst, 'delete', iType, iYear, isAdult FROM distinct_credits ANTI JOIN rebuilt USING (nconst, tconst)
UNION ALL
SELECT nconst, tconst, 'update', iType, iYear, isAdult
FROM (FROM rebuilt EXCEPT FROM distinct_credits) SEMI JOIN distinct_credits USING (nconst, tconst)
