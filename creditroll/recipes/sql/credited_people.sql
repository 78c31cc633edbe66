SELECT * FROM name_basics WHERE knownForTitles <> '\N'
