SELECT * FROM typed_titles WHERE iYear IS NOT NULL
