WITH pieces AS (
    SELECT day, greatest(pickup, day) AS begins, least(dropoff, day + 1) AS ends
    FROM (
        SELECT pickup, dropoff, unnest(list_distinct([pickup::DATE, dropoff::DATE])) AS day
        FROM (${located_trips}))
    WHERE begins < ends
),
levels AS (
    SELECT day, instant, sum(change) OVER (PARTITION BY day ORDER BY instant) AS under_way
    FROM (SELECT day, unnest([begins, ends]) AS instant, unnest([1, -1]) AS change FROM pieces)
)
SELECT day AS full_date, under_way::BIGINT AS peak_trips, instant AS peak_at, occupied_hours
FROM levels
JOIN (SELECT day, sum(epoch(ends - begins)) / 3600 AS occupied_hours FROM pieces GROUP BY day)
    USING (day)
QUALIFY row_number() OVER (PARTITION BY day ORDER BY under_way DESC, instant) = 1
