SELECT * FROM stored_daily WHERE NOT isnan(avg_temp) QUALIFY avg_temp = max(avg_temp) OVER ()
