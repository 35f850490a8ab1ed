-- The copies of a trip, best first.
total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
extra DESC NULLS LAST, mta_tax DESC NULLS LAST, tolls_amount DESC NULLS LAST,
trip_distance DESC NULLS LAST, passenger_count DESC NULLS LAST
