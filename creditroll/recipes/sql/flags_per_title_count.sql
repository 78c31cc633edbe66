SELECT content, sum(COLUMNS('^any')::INTEGER)::BIGINT FROM profiles GROUP BY content
