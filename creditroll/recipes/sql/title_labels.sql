SELECT tconst, titleType AS iType, primaryTitle AS label FROM title_basics
