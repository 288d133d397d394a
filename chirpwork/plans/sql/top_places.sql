WITH c AS (SELECT place_name, count(*) AS count FROM tweets WHERE (place_name IS NOT NULL AND place_name <> 'NA') GROUP BY place_name)
SELECT CAST(row_number() OVER (ORDER BY count DESC, place_name ASC) AS INTEGER) AS rank, place_name, count
FROM c ORDER BY count DESC, place_name ASC LIMIT 10
