SELECT year, month, part_of_day, count(*) AS trips, sum(revenue) AS revenue
FROM (${located_trips}) GROUP BY ALL
