WITH lex AS (SELECT map(list(token), list(valence)) AS m FROM lexicon), s AS (SELECT t.*, (CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) / sqrt((CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) * (CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) + 15) AS sentiment FROM tweets t, lex), m AS (SELECT s.*, c.entity FROM s JOIN candidates c ON s.text IS NOT NULL AND len(list_filter(c.aliases, lambda a: contains(lower(s.text), a))) > 0)
SELECT CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) AS created_at, entity, count(*) AS posts, avg(sentiment) AS avg_sentiment,
  100.0::DOUBLE * count(*) FILTER (WHERE CASE WHEN sentiment > 0.05 THEN 'positive' WHEN sentiment < -0.05 THEN 'negative' ELSE 'neutral' END = 'positive') / count(*) AS positive,
  100.0::DOUBLE * count(*) FILTER (WHERE CASE WHEN sentiment > 0.05 THEN 'positive' WHEN sentiment < -0.05 THEN 'negative' ELSE 'neutral' END = 'negative') / count(*) AS negative
FROM m WHERE CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-10-31' GROUP BY 1, 2
