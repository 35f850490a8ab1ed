SELECT trip_id, count(*) AS copies, count(DISTINCT period) AS months, count(DISTINCT year) AS years,
    max(in_month) AS most_in_month, min(period) AS first_period, max(period) AS last_period,
    count(DISTINCT if(isnan(total_amount), NULL, total_amount)) AS distinct_totals
FROM (
    SELECT *, printf('%04d-%02d', year, month) AS period,
        count(*) OVER (PARTITION BY trip_id, year, month) AS in_month
    FROM stored_facts WHERE trip_id IS NOT NULL)
GROUP BY trip_id
HAVING copies > 1
