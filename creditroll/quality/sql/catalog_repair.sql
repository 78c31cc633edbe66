WITH list_tokens AS (
    SELECT nconst, field, generate_subscripts(items, 1) AS place, trim(unnest(items), ' ') AS token
    FROM (
        SELECT nconst, 'professions' AS field, string_split(nullif(primaryProfession, '\N'), ',') AS items
        FROM name_basics
        UNION ALL SELECT nconst, 'titles', string_split(nullif(knownForTitles, '\N'), ',') FROM name_basics
    )
),
remaining AS (
    SELECT nconst, field, if(field = 'titles', coalesce(exact.tconst, lowered.tconst), lower(token)) AS mended,
        min(place) AS place
    FROM list_tokens
    LEFT JOIN title_basics exact ON exact.tconst = token LEFT JOIN title_basics lowered ON lowered.tconst = lower(token)
    WHERE token NOT IN ('', '\N')
    GROUP BY ALL
),
lists AS (
    SELECT nconst, count(mended) AS kept,
        string_agg(mended, ',' ORDER BY place) FILTER (field = 'professions') AS professions,
        string_agg(mended, ',' ORDER BY place) FILTER (field = 'titles') AS titles
    FROM remaining GROUP BY nconst
),
mended_ids AS (
    SELECT coalesce(nconst, translate(lower(imdb), ' /', '')) AS nconst,
        string_agg(DISTINCT QID, ' || ' ORDER BY QID) AS QID
    FROM xwalk_people LEFT JOIN name_basics ON nconst = imdb GROUP BY 1
)
SELECT nconst,
    CASE WHEN primaryProfession IS NOT NULL THEN coalesce(professions, '\N') END AS primaryProfession,
    CASE WHEN knownForTitles IS NOT NULL THEN coalesce(titles, '\N') END AS knownForTitles,
    QID, coalesce(written, 0) - coalesce(kept, 0) AS dropped_tokens
FROM name_basics
LEFT JOIN lists USING (nconst) LEFT JOIN mended_ids USING (nconst)
LEFT JOIN (SELECT nconst, count(*) AS written FROM list_tokens GROUP BY nconst) USING (nconst)
