-- The percentage is rounded half to even on its shortest decimal form.
SELECT iType,
    (CASE WHEN hundredths % 2 = 0.5 THEN floor(hundredths) ELSE round(hundredths) END)::DOUBLE / 100 AS adult_percent
FROM (
    SELECT iType, (count(*) FILTER (isAdult = 1) / count(*) * 100)::VARCHAR::DECIMAL(28, 24) * 100 AS hundredths
    FROM typed_titles
    GROUP BY iType
)
