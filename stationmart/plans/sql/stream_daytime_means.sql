SELECT * FROM daytime_means
