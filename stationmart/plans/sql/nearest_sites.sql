SELECT * FROM three_nearest
