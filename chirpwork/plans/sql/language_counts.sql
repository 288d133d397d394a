SELECT lang, count(*) AS count FROM tweets WHERE (lang IS NOT NULL AND lang <> 'NA') GROUP BY lang
