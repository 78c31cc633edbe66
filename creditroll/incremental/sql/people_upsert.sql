SELECT * FROM edited_names
