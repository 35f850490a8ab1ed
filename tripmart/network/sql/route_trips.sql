-- The weights of the zone graph.
SELECT pulocationid, dolocationid, count(*) AS trips FROM (${staged_trips}) GROUP BY ALL
