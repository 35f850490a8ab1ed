WITH usable AS (
    SELECT trip_id, year, month, if(isnan(total_amount), NULL, total_amount) AS total_amount
    FROM (${fact_key_uses})
    WHERE trip_id <> ''
        AND len(list_filter(uses, lambda one: one.known)) = 5
        AND pickup_date_id BETWEEN dayofyear(make_date(year, month, 1))
            AND dayofyear(last_day(make_date(year, month, 1)))
)
SELECT *, count(*) OVER (PARTITION BY trip_id) - 1 AS copies_removed
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY year, month, total_amount DESC NULLS LAST) = 1
