-- Of the four tables only raw_trips has the expected layout, so only its values are checked.
WITH layouts AS (
    SELECT source_table, CASE
        WHEN bool_or(required AND status = 'missing') THEN 'required_columns'
        WHEN bool_or(status = 'wrong_type') THEN 'column_types' END AS layout_failure
    FROM (${raw_schema_report}) GROUP BY source_table
),
sizes AS (
    SELECT source_table, source_year AS year, source_month AS month, count(*) AS size
    FROM (${union_drifted_months}) GROUP BY ALL
),
calendar AS (
    SELECT source_table, year, unnest(range(1, 13))::INTEGER AS month FROM sizes GROUP BY 1, 2
),
verdicts AS (
    SELECT source_table, year, month, size,
        CASE WHEN size IS NULL THEN 'source_present' ELSE coalesce(
            layout_failure,
            nullif(concat_ws(',', if(size < 10000, 'min_rows', NULL), failures), ''))
        END AS failed_checks
    FROM calendar
    JOIN layouts USING (source_table)
    LEFT JOIN sizes USING (source_table, year, month)
    LEFT JOIN (SELECT year, month, failures FROM (${raw_content_failures})) USING (year, month)
)
SELECT source_table, year, month, coalesce(size, 0) AS row_count, failed_checks IS NULL AS passed,
    string_split(failed_checks, ',')[1] AS first_failure, failed_checks
FROM verdicts
