-- Each raw month's figures, with the checks on its values that it fails.
SELECT *, nullif(concat_ws(',',
    if(null_time_rows > 0, 'timestamps_not_null', NULL),
    if(negative_rows * 100 > row_count, 'negative_duration', NULL),
    if(list_max(map_values(nulls)) * 20 > row_count, 'column_null_rate', NULL),
    if(list_sum(map_values(nulls)) * 20 > row_count * 7, 'total_null_rate', NULL)), '') AS failures
FROM (${raw_month_figures})
