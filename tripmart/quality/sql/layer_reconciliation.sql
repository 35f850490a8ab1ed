WITH records AS (
    SELECT source_year, source_month, total_amount, broken = [] AS valid,
        row_number() OVER (PARTITION BY trip_id, broken ORDER BY ${survivor_order}) = 1 AS best
    FROM (${checked_records})
),
fact AS (
    SELECT year AS source_year, month AS source_month, count(*) AS size, sum(total_amount) AS total
    FROM (${fact_rows}) GROUP BY ALL
)
SELECT source_year, source_month, count(*) AS raw_rows,
    count(*) FILTER (NOT valid) AS rejected_rows,
    count(*) FILTER (valid AND NOT best) AS duplicate_rows,
    count(*) FILTER (valid AND best) AS staged_rows,
    coalesce(max(size), 0) AS fact_rows,
    coalesce(sum(total_amount) FILTER (valid), 0) AS valid_total,
    coalesce(sum(total_amount) FILTER (valid AND NOT best), 0) AS duplicate_total,
    coalesce(max(total), 0) AS fact_total
FROM records LEFT JOIN fact USING (source_year, source_month)
GROUP BY source_year, source_month
