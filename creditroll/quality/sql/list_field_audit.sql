WITH lists AS (
    SELECT column_name, coalesce(string_split(nullif(field, '\N'), ','), []) AS items
    FROM (
        SELECT 'primaryProfession' AS column_name, primaryProfession AS field FROM name_basics
        UNION ALL SELECT 'knownForTitles', knownForTitles FROM name_basics
        UNION ALL SELECT 'genres', genres FROM title_basics
    )
)
SELECT column_name, len(items)::INTEGER AS list_length, count(*) AS row_count,
    count(*) FILTER (list_unique(items) < len(items)) AS with_repeat,
    count(*) FILTER (list_contains(items, '')) AS with_empty,
    count(*) FILTER ([trim(item, ' ') FOR item IN items] <> items) AS with_padding,
    count(*) FILTER (list_contains(items, '\N')) AS with_marker
FROM lists
GROUP BY column_name, list_length
