SELECT * FROM norms
