WITH fitted AS (
    SELECT year, month, fare_amount::DOUBLE AS fare, trip_distance::DOUBLE AS miles,
        trip_duration_minutes::DOUBLE AS minutes,
        fare - avg(fare) OVER monthly AS y, miles - avg(miles) OVER monthly AS a,
        minutes - avg(minutes) OVER monthly AS b
    FROM (${staged_trips})
    WHERE ratecodeid = 1 AND trip_distance <= 100
    WINDOW monthly AS (PARTITION BY year, month)
),
tariffs AS (
    SELECT year, month, count(*) AS trips, sum(a * a) AS aa, sum(b * b) AS bb, sum(a * b) AS ab,
        if(aa * bb - ab * ab > 1e-12 * aa * bb AND isfinite(max(fare)), aa * bb - ab * ab, NULL)
            AS determinant,
        (sum(a * y) * bb - sum(b * y) * ab) / determinant AS per_mile,
        (sum(b * y) * aa - sum(a * y) * ab) / determinant AS per_minute,
        avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes) AS base_fare
    FROM fitted GROUP BY year, month HAVING trips >= 30
)
SELECT year, month, trips, base_fare, per_mile, per_minute,
    sqrt(avg((fare - base_fare - per_mile * miles - per_minute * minutes) ** 2)) AS rmse
FROM tariffs JOIN fitted USING (year, month)
GROUP BY ALL
