SELECT * FROM title_basics WHERE titleType IN (SELECT iType FROM type_categories WHERE category = 'TV')
