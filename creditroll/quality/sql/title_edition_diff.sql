SELECT tconst,
    CASE WHEN e.tconst IS NULL THEN 'added' WHEN c.tconst IS NULL THEN 'removed' ELSE 'changed' END AS status,
    CASE WHEN status = 'changed' THEN concat_ws(',',
        CASE WHEN e.titleType IS DISTINCT FROM c.titleType THEN 'titleType' END,
        CASE WHEN e.primaryTitle IS DISTINCT FROM c.primaryTitle THEN 'primaryTitle' END,
        CASE WHEN e.originalTitle IS DISTINCT FROM c.originalTitle THEN 'originalTitle' END,
        CASE WHEN e.isAdult IS DISTINCT FROM c.isAdult THEN 'isAdult' END,
        CASE WHEN e.startYear IS DISTINCT FROM c.startYear THEN 'startYear' END,
        CASE WHEN e.endYear IS DISTINCT FROM c.endYear THEN 'endYear' END,
        CASE WHEN e.runtimeMinutes IS DISTINCT FROM c.runtimeMinutes THEN 'runtimeMinutes' END,
        CASE WHEN e.genres IS DISTINCT FROM c.genres THEN 'genres' END
    ) END AS changed_fields
FROM dump_titles e FULL JOIN title_basics c USING (tconst)
WHERE changed_fields IS DISTINCT FROM ''
