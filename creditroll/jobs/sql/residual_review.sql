SELECT 'unknown_for' AS residual, tconst AS record_id, iType, iYear, isAdult
FROM typed_titles ANTI JOIN mentions USING (tconst)
UNION ALL
SELECT 'unknown_profession', nconst, NULL, NULL, NULL FROM name_basics WHERE primaryProfession = '\N'
