-- Each person takes the least label among their collaborators until no label falls any more.
WITH RECURSIVE labelled (nconst, component_id) USING KEY (nconst) AS (
    SELECT nconst, nconst FROM name_basics
    UNION ALL
    SELECT nconst, min(offer)
    FROM (SELECT tconst, min(component_id) AS offer FROM labelled JOIN listings USING (nconst) GROUP BY tconst)
    JOIN listings USING (tconst) JOIN recurring.labelled USING (nconst)
    WHERE offer < component_id
    GROUP BY nconst
), components AS (
    SELECT component_id, count(DISTINCT nconst) AS people, count(DISTINCT tconst) AS titles
    FROM labelled LEFT JOIN listings USING (nconst)
    GROUP BY component_id
)
SELECT * FROM labelled JOIN components USING (component_id)
