SELECT observation_date, count(*) AS n_rows, parsed_date FROM dated_reports GROUP BY ALL
