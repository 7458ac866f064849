SELECT * FROM artists
