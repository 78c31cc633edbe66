SELECT * REPLACE (
    nullif(knownForProfession, 'NA') AS knownForProfession, coalesce(content::VARCHAR, 'Summary') AS content
)
FROM member_measures
