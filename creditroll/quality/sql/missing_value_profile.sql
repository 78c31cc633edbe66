WITH cells AS (
    SELECT 'name_basics' AS table_name, * FROM name_basics UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'title_basics', * FROM title_basics UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), all_columns AS (
    SELECT 'name_basics' AS table_name, column_name FROM (DESCRIBE name_basics)
    UNION ALL SELECT 'title_basics', column_name FROM (DESCRIBE title_basics)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(text) AS null_count,
    count(*) FILTER (text = '\N') AS marker_count,
    CASE WHEN column_name IN ('birthYear', 'deathYear', 'isAdult', 'startYear', 'endYear', 'runtimeMinutes')
        THEN count(*) FILTER (text <> '\N' AND number IS NULL) END AS not_numeric,
    count(DISTINCT nullif(text, '\N')) AS distinct_values,
    max(length(text))::INTEGER AS max_length
FROM all_columns LEFT JOIN cells USING (table_name, column_name) LEFT JOIN numbers USING (text)
GROUP BY table_name, column_name
