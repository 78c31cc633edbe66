SELECT nconst, nullif(birthYear, '\N') AS birthYear, nullif(deathYear, '\N') AS deathYear FROM name_basics
