SELECT tconst,
    TRY_CAST(regexp_extract(COLUMNS(['startYear', 'runtimeMinutes']), '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
        AS DOUBLE)
FROM title_basics
