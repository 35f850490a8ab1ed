SELECT TRY_CAST(locationid AS INTEGER) AS location_key,
    nullif(borough, '') AS borough, nullif(zone_name, '') AS zone
FROM zone_lookup
