WITH lex AS (SELECT map(list(token), list(valence)) AS m FROM lexicon), s AS (SELECT t.*, (CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) / sqrt((CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) * (CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) + 15) AS sentiment FROM tweets t, lex), l AS (SELECT CASE WHEN sentiment > 0.05 THEN 'positive' WHEN sentiment < -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment_label FROM s WHERE (text IS NOT NULL AND (contains(lower(text), lower('lena port')) OR contains(lower(text), lower('port'))))),
labels AS (SELECT * FROM (VALUES ('positive'), ('neutral'), ('negative')) v(sentiment_label))
SELECT labels.sentiment_label, count(l.sentiment_label) AS count FROM labels LEFT JOIN l USING (sentiment_label) GROUP BY labels.sentiment_label
