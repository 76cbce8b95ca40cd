SELECT strftime(observation_date, '%Y-%m') AS obs_month, forecast_site_code, observation_date, avg_temp
FROM daytime_means
QUALIFY max(avg_temp) OVER (PARTITION BY obs_month) - avg_temp <= 1e-9
