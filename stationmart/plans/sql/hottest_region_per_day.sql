SELECT observation_date, region, count(*) AS n_sites, avg(avg_temp) AS region_mean
FROM regional_days
GROUP BY observation_date, region
QUALIFY max(region_mean) OVER (PARTITION BY observation_date) - region_mean <= 1e-9
