WITH d AS (SELECT tweet_id, user_id_str, screen_name, created_at, text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, lang, place_name, place_lat, place_lon, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC NULLS LAST, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, user_id_str DESC NULLS LAST, screen_name DESC NULLS LAST, created_at DESC NULLS LAST, text DESC NULLS LAST, hashtags DESC NULLS LAST, in_reply_to_screen_name DESC NULLS LAST, lang DESC NULLS LAST, place_name DESC NULLS LAST, place_lat DESC NULLS LAST, place_lon DESC NULLS LAST) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1),
lex AS (SELECT map(list(token), list(valence)) AS m FROM lexicon), s AS (SELECT t.*, (CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) / sqrt((CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) * (CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) + 15) AS sentiment FROM d t, lex),
m AS (SELECT s.place_name, c.entity, s.user_id_str, avg(s.sentiment) AS stance FROM s JOIN candidates c ON s.text IS NOT NULL AND len(list_filter(c.aliases, lambda a: contains(lower(s.text), a))) > 0
  WHERE s.user_id_str IS NOT NULL AND s.place_name IS NOT NULL AND s.place_name <> 'NA' GROUP BY 1, 2, 3),
a AS (SELECT place_name, entity, count(*) AS authors, count(*) FILTER (WHERE stance > 0.05) AS favourable, count(*) FILTER (WHERE stance < -0.05) AS unfavourable FROM m GROUP BY 1, 2)
SELECT *, favourable - unfavourable AS lead, CAST(row_number() OVER (PARTITION BY place_name ORDER BY favourable - unfavourable DESC, authors DESC, entity) AS INTEGER) AS rank FROM a
