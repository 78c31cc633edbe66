SELECT knownForProfession, sum(content)::BIGINT AS credits_by_token,
    (sum(content) FILTER (occurrence = 1))::BIGINT AS credits_by_person,
    count(*) FILTER (occurrence = 2) AS repeating_people,
    count(DISTINCT nconst) FILTER (QID IS NOT NULL) AS linked_people,
    count(DISTINCT QID) AS id_sets, count(DISTINCT [QID]) AS id_sets_with_null,
    credits_by_token = credits_by_person AND id_sets = id_sets_with_null AS reports_agree
FROM (SELECT *, row_number() OVER (PARTITION BY nconst, knownForProfession) AS occurrence FROM members)
GROUP BY knownForProfession
