SELECT * FROM analyzed
