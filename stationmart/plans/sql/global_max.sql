SELECT max(avg_temp) AS max_avg_temp FROM stored_daily WHERE NOT isnan(avg_temp)
