SELECT * FROM described_days WHERE avg_temp = (SELECT max(avg_temp) FROM stored_daily WHERE NOT isnan(avg_temp))
