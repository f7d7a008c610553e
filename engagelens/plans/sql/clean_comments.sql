SELECT * FROM clean_comments
