SELECT nconst, content::VARCHAR AS content FROM name_basics LEFT JOIN profiles USING (nconst)
