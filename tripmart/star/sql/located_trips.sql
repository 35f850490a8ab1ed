-- Staged trips with their zones' names and their part of day.
SELECT t.*, t.tpep_pickup_datetime AS pickup, t.tpep_dropoff_datetime AS dropoff, s.part_of_day,
    p.borough AS pickup_borough, p.zone_name AS pickup_zone,
    d.borough AS dropoff_borough, d.zone_name AS dropoff_zone
FROM (${staged_trips}) t
JOIN (${time_slots}) s ON s.hour = t.pickup_hour AND s.day_of_week = t.pickup_dayofweek
LEFT JOIN zone_lookup p ON p.locationid = t.pulocationid
LEFT JOIN zone_lookup d ON d.locationid = t.dolocationid
