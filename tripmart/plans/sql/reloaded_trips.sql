-- The staged trips after each month's latest delivery, if it stages any, has replaced the month.
WITH versions AS (${staged_versions}),
delivered AS (
    SELECT * FROM versions SEMI JOIN (${latest_delivery_sizes}) USING (year, month, delivered_at)
)
SELECT * FROM delivered
UNION ALL
SELECT * FROM versions ANTI JOIN delivered USING (year, month) WHERE delivered_at IS NULL
