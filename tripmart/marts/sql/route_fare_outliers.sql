WITH compared AS (
    SELECT *, count(*) OVER peer_group AS peers, median(cents) OVER peer_group AS median_cents
    FROM (SELECT *, round(fare_amount::DOUBLE * 100) AS cents FROM (${staged_trips}))
    WINDOW peer_group AS (PARTITION BY year, pulocationid, dolocationid, ratecodeid)
)
SELECT trip_id, year, pulocationid, dolocationid, ratecodeid, cents / 100 AS fare_amount, peers,
    median_cents / 100 AS median_fare, cents / nullif(median_cents, 0) AS fare_ratio
FROM compared
WHERE peers >= 5 AND cents > 3 * median_cents
