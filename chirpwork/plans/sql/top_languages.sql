WITH c AS (SELECT lang, count(*) AS count FROM tweets WHERE (lang IS NOT NULL AND lang <> 'NA') GROUP BY lang)
SELECT CAST(row_number() OVER (ORDER BY count DESC, lang ASC) AS INTEGER) AS rank, lang, count
FROM c ORDER BY count DESC, lang ASC LIMIT 10
