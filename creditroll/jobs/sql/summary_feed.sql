SELECT nullif(knownForProfession, 'NA') AS knownForProfession,
    format('{:,}', m.people) AS people, format('{:,}', m.credits) AS credits, minReleaseYear, maxReleaseYear,
    format('{:,}', m.anyAdult) AS anyAdult,
    m.people / 150000 AS people_size, m.credits / 150000 AS credits_size, nullif(m.anyAdult, 0) / 5000 AS adult_size
FROM member_measures m
WHERE content IS NULL
