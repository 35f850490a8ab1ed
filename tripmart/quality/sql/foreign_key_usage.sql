SELECT year, month, foreign_key, count(*) AS distinct_values,
    count(*) FILTER (known) AS known_values,
    coalesce(sum(size) FILTER (known), 0) / sum(size) AS resolved_share,
    max(size) / sum(size) AS top_value_share
FROM (
    SELECT *, count(*) AS size
    FROM (SELECT year, month, unnest(uses, recursive := true) FROM (${fact_key_uses}))
    GROUP BY ALL)
GROUP BY ALL
