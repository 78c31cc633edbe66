SELECT change_id, tconst, category, nconst, changed_at, iYear
FROM (
    SELECT DISTINCT change_id, nconst, changed_at, unnest(string_split(knownForTitles, ',')) AS tconst
    FROM name_changes WHERE change_type <> 'delete'
)
JOIN typed_titles USING (tconst) JOIN title_categories USING (tconst)
