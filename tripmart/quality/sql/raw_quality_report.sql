WITH figures AS (${raw_month_figures}),
by_column AS (
    SELECT year, month, row_count,
        unnest(map_keys(nulls)) AS subject, unnest(map_values(nulls)) AS missing
    FROM figures
),
findings(year, month, check_name, subject, observed, threshold) AS (
    SELECT year, month, 'min_rows', 'all', row_count::DOUBLE, 10000::DOUBLE FROM figures
    UNION ALL
    SELECT year, month, 'timestamps_not_null', subject, missing, 0
    FROM by_column WHERE subject LIKE 'tpep%'
    UNION ALL
    SELECT year, month, 'negative_duration', 'all', negative_rows / greatest(row_count, 1), 0.01
    FROM figures
    UNION ALL
    SELECT year, month, 'column_null_rate', subject, missing / greatest(row_count, 1), 0.05
    FROM by_column
    UNION ALL
    SELECT year, month, 'total_null_rate', 'all', sum(missing) / greatest(sum(row_count), 1), 0.05
    FROM by_column GROUP BY year, month
)
SELECT *, if(check_name = 'min_rows', observed >= threshold, observed <= threshold) AS passed
FROM findings
