SELECT place_name, count(*) AS count FROM tweets WHERE (place_name IS NOT NULL AND place_name <> 'NA') GROUP BY place_name
