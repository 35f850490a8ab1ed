SELECT year, month, foreign_key, key_value, count(*) AS fact_rows
FROM (SELECT year, month, unnest(uses, recursive := true) FROM (${fact_key_uses}))
WHERE known IS NOT TRUE
GROUP BY ALL
