WITH c AS (SELECT place_name, lang, count(*) AS count FROM tweets WHERE (place_name IS NOT NULL AND place_name <> 'NA') AND (lang IS NOT NULL AND lang <> 'NA') GROUP BY 1, 2)
SELECT place_name, lang, count, 100.0::DOUBLE * count / sum(count) OVER (PARTITION BY place_name) AS share FROM c
