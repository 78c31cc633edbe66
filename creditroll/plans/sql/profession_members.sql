SELECT nconst, knownForProfession, content, minReleaseYear, maxReleaseYear, QID FROM members
