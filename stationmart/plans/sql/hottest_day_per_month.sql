SELECT strftime(observation_date, '%Y-%m') AS obs_month, *
FROM described_days
WHERE NOT isnan(avg_temp)
QUALIFY avg_temp = max(avg_temp) OVER (PARTITION BY obs_month)
