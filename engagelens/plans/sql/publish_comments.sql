SELECT * FROM serving_comments
