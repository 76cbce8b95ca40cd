SELECT dt, forecast_site_code, count(*) AS est_rows, (sum(count(*)) OVER (PARTITION BY dt))::BIGINT AS batch_rows
FROM observations
WHERE forecast_site_code IS NOT NULL
GROUP BY dt, forecast_site_code
QUALIFY est_rows >= 0.015::DOUBLE * batch_rows
