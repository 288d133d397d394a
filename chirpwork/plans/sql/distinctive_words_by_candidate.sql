WITH d AS (SELECT tweet_id, user_id_str, screen_name, created_at, text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, lang, place_name, place_lat, place_lon, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC NULLS LAST, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, user_id_str DESC NULLS LAST, screen_name DESC NULLS LAST, created_at DESC NULLS LAST, text DESC NULLS LAST, hashtags DESC NULLS LAST, in_reply_to_screen_name DESC NULLS LAST, lang DESC NULLS LAST, place_name DESC NULLS LAST, place_lat DESC NULLS LAST, place_lon DESC NULLS LAST) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1),
p AS (SELECT *, list_distinct(list_transform(regexp_split_to_array(text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g')))) AS words FROM d WHERE text IS NOT NULL),
named AS (SELECT c.entity, c.aliases, p.words FROM p JOIN candidates c ON len(list_filter(c.aliases, lambda a: contains(lower(p.text), a))) > 0),
n AS (SELECT entity, any_value(aliases) AS aliases, count(*) AS n FROM named GROUP BY 1),
a AS (SELECT entity, word, count(*) AS a FROM (SELECT entity, unnest(words) AS word FROM named) GROUP BY 1, 2),
f AS (SELECT word, count(*) AS f FROM (SELECT unnest(words) AS word FROM p) GROUP BY 1),
x AS (SELECT entity, word, a::DOUBLE AS a, (f - a)::DOUBLE AS b, n::DOUBLE AS n, ((SELECT count(*) FROM p) - n)::DOUBLE AS m FROM a JOIN f USING (word) JOIN n USING (entity)
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words) AND NOT list_contains(string_split(array_to_string(aliases, ' '), ' '), word)),
y AS (SELECT *, 2 * (a * ln(a / (n * (a + b) / (n + m))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (m * (a + b) / (n + m))) END) AS score FROM x WHERE a * m > b * n),
z AS (SELECT *, CAST(row_number() OVER (PARTITION BY entity ORDER BY score DESC, word) AS INTEGER) AS rank FROM y)
SELECT entity, rank, word, CAST(a AS BIGINT) AS posts, CAST(b AS BIGINT) AS other_posts, score FROM z WHERE rank <= 10
