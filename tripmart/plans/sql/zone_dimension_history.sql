-- Every zone gets a state in every edition, null where it is not listed; versions are the changes.
WITH entries AS (
    SELECT locationid, valid_from, [borough, zone_name] AS state
    FROM (FROM zone_editions UNION ALL BY NAME FROM zone_lookup)
    QUALIFY row_number() OVER (PARTITION BY locationid, valid_from ORDER BY entry_id DESC) = 1
),
changes AS (
    SELECT zones.locationid, editions.valid_from, state
    FROM (SELECT DISTINCT locationid FROM entries) AS zones
    CROSS JOIN (SELECT DISTINCT valid_from FROM entries) AS editions
    LEFT JOIN entries ON entries.locationid = zones.locationid
        AND entries.valid_from IS NOT DISTINCT FROM editions.valid_from
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY zones.locationid ORDER BY editions.valid_from NULLS FIRST)
),
versions AS (
    SELECT *, (count(state) OVER in_order)::INTEGER AS version,
        lead(valid_from) OVER in_order AS valid_to
    FROM changes
    WINDOW in_order AS (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
    QUALIFY state IS NOT NULL
)
SELECT trip_id, full_date,
    pulocationid AS pickup_location_id, a.version AS pickup_version,
    a.valid_from AS pickup_valid_from, a.valid_to AS pickup_valid_to,
    a.state[1] AS pickup_borough, a.state[2] AS pickup_zone,
    dolocationid AS dropoff_location_id, b.version AS dropoff_version,
    b.valid_from AS dropoff_valid_from, b.valid_to AS dropoff_valid_to,
    b.state[1] AS dropoff_borough, b.state[2] AS dropoff_zone
FROM (SELECT *, tpep_pickup_datetime::DATE AS full_date FROM (${staged_trips}))
LEFT JOIN versions AS a ON a.locationid = pulocationid
    AND coalesce(a.valid_from <= full_date, true) AND coalesce(full_date < a.valid_to, true)
LEFT JOIN versions AS b ON b.locationid = dolocationid
    AND coalesce(b.valid_from <= full_date, true) AND coalesce(full_date < b.valid_to, true)
