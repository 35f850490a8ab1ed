SELECT year AS source_year, month AS source_month, row_count, null_time_rows, negative_rows,
    list_sum(map_values(nulls))::BIGINT AS null_cells,
    list_max(map_values(nulls)) AS worst_column_nulls,
    row_count >= 10000 AS enough_rows, failures IS NULL AS content_passed
FROM (${raw_content_failures})
WHERE row_count > 0
