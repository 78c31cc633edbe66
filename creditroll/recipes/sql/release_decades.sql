SELECT tconst, iYear, (floor(iYear / 10) * 10)::BIGINT AS decade FROM typed_titles
