WITH votes AS (
  SELECT tweet_id, annotator, arg_max(vote, (annotated_at, vote)) AS vote FROM (
    SELECT tweet_id, annotator, annotated_at, CASE lower(trim(label)) WHEN 'positive' THEN 'positive' WHEN 'negative' THEN 'negative' WHEN 'neutral' THEN 'neutral' WHEN 'pos' THEN 'positive' WHEN 'neg' THEN 'negative' WHEN 'neu' THEN 'neutral' END AS vote FROM sentiment_annotations) WHERE vote IS NOT NULL
  GROUP BY tweet_id, annotator), counts AS (
  SELECT tweet_id, count(*) AS votes, count(*) FILTER (WHERE vote = 'positive') AS p,
         count(*) FILTER (WHERE vote = 'neutral') AS u, count(*) FILTER (WHERE vote = 'negative') AS n FROM votes GROUP BY tweet_id),
majority AS (SELECT tweet_id, votes, CASE WHEN p > u AND p > n THEN 'positive' WHEN u > p AND u > n THEN 'neutral' WHEN n > p AND n > u THEN 'negative' END AS label FROM counts), lex AS (SELECT map(list(token), list(valence)) AS m FROM lexicon), d AS (SELECT tweet_id, user_id_str, screen_name, created_at, text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, lang, place_name, place_lat, place_lon, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC NULLS LAST, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, user_id_str DESC NULLS LAST, screen_name DESC NULLS LAST, created_at DESC NULLS LAST, text DESC NULLS LAST, hashtags DESC NULLS LAST, in_reply_to_screen_name DESC NULLS LAST, lang DESC NULLS LAST, place_name DESC NULLS LAST, place_lat DESC NULLS LAST, place_lon DESC NULLS LAST) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT d.tweet_id, (CASE WHEN d.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(d.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) / sqrt((CASE WHEN d.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(d.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) * (CASE WHEN d.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(d.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) + 15) AS sentiment FROM d, lex)
SELECT m.label AS gold_label, CASE WHEN s.sentiment > 0.05 THEN 'positive' WHEN s.sentiment < -0.05 THEN 'negative' ELSE 'neutral' END AS predicted_label, count(*) AS tweets
FROM majority m JOIN s USING (tweet_id) WHERE m.label IS NOT NULL GROUP BY 1, 2
