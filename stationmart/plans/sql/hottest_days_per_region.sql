SELECT *, (rank() OVER (PARTITION BY region ORDER BY avg_temp DESC))::INT AS day_rank
FROM regional_days
QUALIFY day_rank <= 10
