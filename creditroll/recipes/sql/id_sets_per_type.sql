SELECT iType, count(DISTINCT QID) AS id_sets FROM linked_titles GROUP BY iType
