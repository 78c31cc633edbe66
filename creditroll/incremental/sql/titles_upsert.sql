SELECT tconst, e.iType, e.iYear, e.isAdult, QID,
    CASE WHEN t.tconst IS NULL THEN 'inserted' WHEN e IS DISTINCT FROM t THEN 'updated' ELSE 'unchanged' END AS status
FROM edited_titles e LEFT JOIN typed_titles t USING (tconst) LEFT JOIN title_ids USING (tconst)
