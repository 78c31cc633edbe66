SELECT * EXCLUDE (content) FROM member_measures WHERE content IS NULL
