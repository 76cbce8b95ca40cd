SELECT dt, count(*) AS n_rows, dt[1:4] || '-' || dt[5:6] AS batch_month FROM observations GROUP BY dt
