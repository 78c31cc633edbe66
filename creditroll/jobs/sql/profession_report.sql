SELECT * REPLACE (coalesce(content::VARCHAR, 'Summary') AS content) FROM member_measures
