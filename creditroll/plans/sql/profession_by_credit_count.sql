SELECT * FROM member_measures WHERE content IS NOT NULL
