-- A pattern that matches the names of the fractional staged columns.
'_amount$|^fare_per_|^trip_d|^(extra|mta_tax|tip_rate|avg_speed_mph|revenue)$'
