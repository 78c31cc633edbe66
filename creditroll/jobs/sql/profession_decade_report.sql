WITH labelled AS (
    SELECT * REPLACE (unnest([content::VARCHAR, 'Summary']) AS content), members.content AS titles FROM members
), measures AS (
    SELECT knownForProfession, content, count(*) AS people, sum(titles)::BIGINT AS credits,
        count(DISTINCT QID) AS in_wikidata,
        min(minReleaseYear) AS minKnownForYear, max(maxReleaseYear) AS maxKnownForYear,
        count(*) FILTER (anyAdult) AS anyAdult, count(*) FILTER (anyTV) AS anyTV,
        count(*) FILTER (anyGame) AS anyGame, count(*) FILTER (anyShort) AS anyShort,
        count(*) FILTER (anyFilm) AS anyFilm, count(*) FILTER (anyVideo) AS anyVideo
    FROM (SELECT DISTINCT * FROM labelled)
    GROUP BY knownForProfession, content
)
SELECT m.*,
    nullif(count(*) FILTER (iYear BETWEEN 1890 AND 1899), 0) AS decade_1890,
    nullif(count(*) FILTER (iYear BETWEEN 1900 AND 1909), 0) AS decade_1900,
    nullif(count(*) FILTER (iYear BETWEEN 1910 AND 1919), 0) AS decade_1910,
    nullif(count(*) FILTER (iYear BETWEEN 1920 AND 1929), 0) AS decade_1920,
    nullif(count(*) FILTER (iYear BETWEEN 1930 AND 1939), 0) AS decade_1930,
    nullif(count(*) FILTER (iYear BETWEEN 1940 AND 1949), 0) AS decade_1940,
    nullif(count(*) FILTER (iYear BETWEEN 1950 AND 1959), 0) AS decade_1950,
    nullif(count(*) FILTER (iYear BETWEEN 1960 AND 1969), 0) AS decade_1960,
    nullif(count(*) FILTER (iYear BETWEEN 1970 AND 1979), 0) AS decade_1970,
    nullif(count(*) FILTER (iYear BETWEEN 1980 AND 1989), 0) AS decade_1980,
    nullif(count(*) FILTER (iYear BETWEEN 1990 AND 1999), 0) AS decade_1990,
    nullif(count(*) FILTER (iYear BETWEEN 2000 AND 2009), 0) AS decade_2000,
    nullif(count(*) FILTER (iYear BETWEEN 2010 AND 2019), 0) AS decade_2010,
    nullif(count(*) FILTER (iYear BETWEEN 2020 AND 2029), 0) AS decade_2020,
    nullif(count(*) FILTER (iYear IS NULL), 0) AS decade_NA
FROM measures m
JOIN labelled l ON l.knownForProfession IS NOT DISTINCT FROM m.knownForProfession AND l.content = m.content
JOIN distinct_credits USING (nconst)
GROUP BY ALL
