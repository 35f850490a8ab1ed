WITH records AS (
    SELECT source_year, source_month, vendorid, broken,
        count(*) OVER (PARTITION BY source_year, source_month, vendorid) AS raw_rows
    FROM (${checked_records})
)
SELECT source_year, source_month, vendorid, rule, raw_rows, count(*) AS failed_rows,
    count(*) FILTER (len(broken) = 1) AS only_failure_rows, count(*) / raw_rows AS failure_rate
FROM (SELECT *, unnest(broken) AS rule FROM records)
GROUP BY source_year, source_month, vendorid, rule, raw_rows
