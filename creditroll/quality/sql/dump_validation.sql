WITH lines AS (
    SELECT *, string_split(line_text, chr(9)) AS fields, trim(split_part(line_text, chr(9), 1), ' ') AS id,
        line_no <> 1 AND trim(line_text, ' ' || chr(9)) <> '' AS is_record
    FROM (
        SELECT 'names' AS dump, *,
            ['nconst', 'primaryName', 'birthYear', 'deathYear', 'primaryProfession', 'knownForTitles'] AS header
        FROM name_dump_lines
        UNION ALL
        SELECT 'titles', *,
            ['tconst', 'titleType', 'primaryTitle', 'originalTitle', 'isAdult', 'startYear', 'endYear',
                'runtimeMinutes', 'genres']
        FROM title_dump_lines
    )
)
SELECT dump, file_name, bool_or(line_no = 1 AND fields = header) AS header_ok,
    count(*) FILTER (line_no <> 1) AS line_count,
    count(*) FILTER (line_no <> 1 AND NOT is_record) AS blank_lines,
    count(*) FILTER (is_record AND len(fields) < len(header)) AS short_lines,
    count(*) FILTER (is_record AND len(fields) > len(header)) AS long_lines,
    count(*) FILTER (is_record AND id IN ('', 'NA')) AS no_id_lines,
    count(*) FILTER (is_record AND id NOT IN ('', 'NA') AND id_lines > 1) AS repeated_id_lines
FROM (SELECT *, count(*) FILTER (is_record) OVER (PARTITION BY dump, id) AS id_lines FROM lines)
GROUP BY dump, file_name
