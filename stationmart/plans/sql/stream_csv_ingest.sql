-- raw_reports: csv_reports
SELECT dt, file_name, coalesce(reason, 'loaded') AS outcome, count(*) AS n_lines FROM checked_reports GROUP BY ALL
UNION ALL
SELECT dt, file_name, 'malformed', count(*)
FROM parsed_lines
WHERE status IN ('wrong_shape', 'bad_number')
GROUP BY dt, file_name
