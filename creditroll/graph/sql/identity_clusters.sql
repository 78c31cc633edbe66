-- Each id takes the least label among its neighbours until no label falls any more.
WITH RECURSIVE links AS (
    SELECT DISTINCT *
    FROM (SELECT 'people' AS crosswalk, * FROM xwalk_people UNION ALL SELECT 'titles', * FROM xwalk_titles)
    WHERE imdb IS NOT NULL AND QID IS NOT NULL
), labelled (crosswalk, imdb, cluster_id) USING KEY (crosswalk, imdb) AS (
    SELECT DISTINCT crosswalk, imdb, imdb FROM links
    UNION ALL
    SELECT crosswalk, imdb, min(offer)
    FROM (SELECT crosswalk, QID, min(cluster_id) AS offer FROM labelled JOIN links USING (crosswalk, imdb) GROUP BY ALL)
    JOIN links USING (crosswalk, QID) JOIN recurring.labelled USING (crosswalk, imdb)
    WHERE offer < cluster_id
    GROUP BY crosswalk, imdb
), clusters AS (
    SELECT crosswalk, cluster_id, count(DISTINCT imdb) AS cluster_size, count(DISTINCT QID) AS cluster_qids
    FROM labelled JOIN links USING (crosswalk, imdb)
    GROUP BY crosswalk, cluster_id
)
SELECT * FROM labelled JOIN clusters USING (crosswalk, cluster_id)
