SELECT * FROM songs WHERE year BETWEEN 2000 AND 2009
