-- Every stored fact with a list of its five foreign keys, and whether each is known.
SELECT *, [
    {foreign_key: 'payment_type_id', key_value: payment_type_id,
        known: payment_type_id BETWEEN 0 AND 6},
    {foreign_key: 'pickup_location_id', key_value: pickup_location_id,
        known: pickup_location_id IN (SELECT locationid FROM zone_lookup)},
    {foreign_key: 'dropoff_location_id', key_value: dropoff_location_id,
        known: dropoff_location_id IN (SELECT locationid FROM zone_lookup)},
    {foreign_key: 'pickup_time_id', key_value: pickup_time_id,
        known: pickup_time_id IN (SELECT time_key FROM (${time_slots}))},
    {foreign_key: 'pickup_date_id', key_value: pickup_date_id,
        known: pickup_date_id BETWEEN 1 AND dayofyear(make_date(year, 12, 31))}] AS uses
FROM stored_facts
