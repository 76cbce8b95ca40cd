SELECT * FROM hottest_derived_day
