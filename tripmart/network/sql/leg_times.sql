-- The lower median of the whole seconds that trips between two different zones took.
SELECT pulocationid, dolocationid, list_sort(list(seconds))[(count(*) + 1) // 2]::BIGINT AS seconds
FROM (
    SELECT *, epoch(date_trunc('second', dropoff) - date_trunc('second', pickup)) AS seconds
    FROM (${located_trips}))
WHERE pulocationid <> dolocationid
GROUP BY pulocationid, dolocationid
