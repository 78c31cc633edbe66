SELECT * EXCLUDE (birthYear, deathYear) FROM name_basics
