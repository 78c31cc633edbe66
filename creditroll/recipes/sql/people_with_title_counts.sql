SELECT n.* REPLACE (number AS birthYear), content
FROM name_basics n LEFT JOIN numbers ON text = birthYear LEFT JOIN profiles USING (nconst)
