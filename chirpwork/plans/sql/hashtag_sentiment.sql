WITH lex AS (SELECT map(list(token), list(valence)) AS m FROM lexicon), s AS (SELECT t.*, (CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) / sqrt((CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) * (CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) + 15) AS sentiment FROM tweets t, lex), t AS (SELECT unnest(list_distinct(regexp_extract_all(lower(text), '(?:^|[^&\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1))) AS hashtag, sentiment FROM s WHERE text IS NOT NULL)
SELECT hashtag, count(*) AS posts, avg(sentiment) AS avg_sentiment,
  100.0::DOUBLE * count(*) FILTER (WHERE CASE WHEN sentiment > 0.05 THEN 'positive' WHEN sentiment < -0.05 THEN 'negative' ELSE 'neutral' END = 'positive') / count(*) AS positive,
  100.0::DOUBLE * count(*) FILTER (WHERE CASE WHEN sentiment > 0.05 THEN 'positive' WHEN sentiment < -0.05 THEN 'negative' ELSE 'neutral' END = 'neutral') / count(*) AS neutral,
  100.0::DOUBLE * count(*) FILTER (WHERE CASE WHEN sentiment > 0.05 THEN 'positive' WHEN sentiment < -0.05 THEN 'negative' ELSE 'neutral' END = 'negative') / count(*) AS negative
FROM t GROUP BY hashtag HAVING count(*) >= 5
