WITH c AS (
    SELECT dt, region, country, count(*) AS n, count(country) AS named,
        max(count(country)) OVER (PARTITION BY dt, region) AS top
    FROM valid_reports
    WHERE region IS NOT NULL
    GROUP BY dt, region, country
)
SELECT dt, region, min(c.country) FILTER (named = top) AS country, max(top) AS country_rows,
    count(c.country) AS n_countries, sum(n - named)::BIGINT AS blank_rows,
    count(c.country) FILTER (named = top) > 1 AS tied
FROM c
GROUP BY dt, region
