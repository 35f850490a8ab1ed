WITH verdicts AS (
    SELECT year, month, row_count AS raw_rows, row_count >= 100 AND failures IS NULL AS raw_passed,
        bool_and(raw_passed) OVER (PARTITION BY year) AS loaded
    FROM (${raw_content_failures})
),
stored_facts AS (
    SELECT * FROM (${fact_rows}) WHERE year IN (SELECT year FROM verdicts WHERE loaded)
),
sizes AS (
    SELECT year, month, count(*) AS size, sum(revenue) AS revenue FROM stored_facts GROUP BY ALL
),
orphans AS (SELECT year, month, count(*) AS orphan_values FROM (${orphan_keys}) GROUP BY ALL)
SELECT year, month, raw_rows, raw_passed, coalesce(size, 0) AS staged_rows,
    coalesce(size, 0) AS fact_rows, coalesce(orphan_values, 0) AS orphan_keys, revenue,
    CASE WHEN NOT loaded THEN 'blocked' WHEN orphan_keys = 0 AND fact_rows >= 100 THEN 'passed'
        ELSE 'failed_checks' END AS status
FROM verdicts LEFT JOIN sizes USING (year, month) LEFT JOIN orphans USING (year, month)
