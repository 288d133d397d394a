WITH d AS (SELECT tweet_id, user_id_str, screen_name, created_at, text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, lang, place_name, place_lat, place_lon, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC NULLS LAST, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, user_id_str DESC NULLS LAST, screen_name DESC NULLS LAST, created_at DESC NULLS LAST, text DESC NULLS LAST, hashtags DESC NULLS LAST, in_reply_to_screen_name DESC NULLS LAST, lang DESC NULLS LAST, place_name DESC NULLS LAST, place_lat DESC NULLS LAST, place_lon DESC NULLS LAST) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1),
w AS (SELECT tweet_id, word FROM (SELECT tweet_id, unnest(list_transform(regexp_split_to_array(text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g')))) AS word FROM d WHERE text IS NOT NULL)
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)),
l AS (SELECT tweet_id, count(*)::DOUBLE AS l FROM w GROUP BY 1),
a AS (SELECT count(*)::DOUBLE AS n, avg(l) AS a FROM l),
f AS (SELECT tweet_id, word, count(*)::DOUBLE AS f FROM w WHERE word IN ('debate', 'on', 'health', 'care') GROUP BY 1, 2),
c AS (SELECT word, count(*)::DOUBLE AS d FROM f GROUP BY 1),
s AS (SELECT tweet_id, sum(ln(1 + (n - c.d + 0.5) / (c.d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)) AS score FROM f JOIN c USING (word) JOIN l USING (tweet_id), a GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY round(score, 9) DESC, tweet_id) AS INTEGER) AS rank FROM s)
SELECT rank, tweet_id, score, text FROM r JOIN d USING (tweet_id) WHERE rank <= 100
