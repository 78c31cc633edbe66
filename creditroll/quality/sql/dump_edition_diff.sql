SELECT nconst,
    CASE WHEN e.nconst IS NULL THEN 'added' WHEN c.nconst IS NULL THEN 'removed' ELSE 'changed' END AS status,
    CASE WHEN status = 'changed' THEN concat_ws(',',
        CASE WHEN e.primaryName IS DISTINCT FROM c.primaryName THEN 'primaryName' END,
        CASE WHEN e.birthYear IS DISTINCT FROM c.birthYear THEN 'birthYear' END,
        CASE WHEN e.deathYear IS DISTINCT FROM c.deathYear THEN 'deathYear' END,
        CASE WHEN e.primaryProfession IS DISTINCT FROM c.primaryProfession THEN 'primaryProfession' END,
        CASE WHEN e.knownForTitles IS DISTINCT FROM c.knownForTitles THEN 'knownForTitles' END
    ) END AS changed_fields
FROM dump_names e FULL JOIN name_basics c USING (nconst)
WHERE changed_fields IS DISTINCT FROM ''
