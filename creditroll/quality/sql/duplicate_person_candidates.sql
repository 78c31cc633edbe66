SELECT regexp_replace(trim(lower(primaryName), ' '), ' +', ' ', 'g') AS name_key, tconst, count(*) AS people,
    min(nconst) AS first_nconst, max(nconst) AS last_nconst, count(DISTINCT number) AS birth_years
FROM listings JOIN name_basics USING (nconst) LEFT JOIN numbers ON text = birthYear
WHERE primaryName <> '\N' AND trim(primaryName, ' ') <> ''
GROUP BY name_key, tconst
HAVING people >= 2
