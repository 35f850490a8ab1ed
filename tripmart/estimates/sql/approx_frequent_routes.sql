SELECT source_year, pulocationid, dolocationid, count(*) AS estimated_rows,
    sum(count(*)) OVER (PARTITION BY source_year)::BIGINT AS year_rows
FROM raw_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY source_year, pulocationid, dolocationid
QUALIFY estimated_rows * 500 >= year_rows
