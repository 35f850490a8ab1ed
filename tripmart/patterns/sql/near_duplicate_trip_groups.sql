WITH RECURSIVE staged AS (${located_trips}),
links AS (
    SELECT a.trip_id AS one, b.trip_id AS other
    FROM staged a JOIN staged b USING (pulocationid, dolocationid, trip_distance)
    WHERE a.trip_id <> b.trip_id AND a.vendorid IS NOT DISTINCT FROM b.vendorid
        AND abs(date_diff('microsecond', a.pickup, b.pickup)) <= 60000000
        AND abs(date_diff('microsecond', a.dropoff, b.dropoff)) <= 60000000
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT one AS trip_id, first(other ORDER BY pickup, other) AS group_id, count(*) AS group_size,
    one = group_id AS is_first
FROM reached JOIN staged ON staged.trip_id = other
GROUP BY one
