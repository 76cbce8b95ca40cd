SELECT *, CASE
    WHEN length(observation_date) = 19 AND observation_date[1:4] <> '0000'
        AND regexp_full_match(observation_date[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN try_cast(observation_date[1:10] AS DATE)
END AS parsed_date
FROM raw_reports
