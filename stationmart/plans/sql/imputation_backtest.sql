SELECT forecast_site_code, count(*) AS n_trials, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, (prev_temp + next_temp) / 2 - screen_temperature AS miss FROM flanked_reports)
WHERE miss IS NOT NULL
GROUP BY ALL
