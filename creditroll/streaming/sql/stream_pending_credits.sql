WITH listed AS (
    SELECT DISTINCT change_id, nconst, changed_at, unnest(string_split(knownForTitles, ',')) AS tconst
    FROM name_changes WHERE change_type <> 'delete'
), pending AS (
    SELECT * FROM listed ANTI JOIN title_basics USING (tconst) WHERE tconst NOT IN ('', '\N')
)
SELECT p.change_id AS name_change_id, p.tconst, t.change_id AS title_change_id, nconst, titleType AS iType
FROM pending p
LEFT JOIN (SELECT DISTINCT * FROM title_changes WHERE change_type <> 'delete') t
    ON t.tconst = p.tconst AND abs(epoch_us(t.changed_at) - epoch_us(p.changed_at)) <= 86400000000
