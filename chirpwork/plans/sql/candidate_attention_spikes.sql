WITH d AS (SELECT tweet_id, user_id_str, screen_name, created_at, text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, lang, place_name, place_lat, place_lon, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC NULLS LAST, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, user_id_str DESC NULLS LAST, screen_name DESC NULLS LAST, created_at DESC NULLS LAST, text DESC NULLS LAST, hashtags DESC NULLS LAST, in_reply_to_screen_name DESC NULLS LAST, lang DESC NULLS LAST, place_name DESC NULLS LAST, place_lat DESC NULLS LAST, place_lon DESC NULLS LAST) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1),
m AS (SELECT c.entity, CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) AS day, d.tweet_id, try_cast(regexp_extract(trim(retweet_count), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) AS rt,
  list_distinct(regexp_extract_all(lower(text), '(?:^|[^&\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1)) AS tags
  FROM d JOIN candidates c ON d.text IS NOT NULL AND len(list_filter(c.aliases, lambda a: contains(lower(d.text), a))) > 0 WHERE CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-10-31'),
v AS (SELECT e.entity, r.day, (SELECT count(*) FROM m WHERE m.entity = e.entity AND m.day = r.day) AS posts
  FROM candidates e, (SELECT CAST(unnest(generate_series(DATE '2020-10-01', DATE '2020-10-31', INTERVAL 1 DAY)) AS DATE) AS day) r),
u AS (SELECT entity, median(posts) AS usual, sum(posts) AS total FROM v GROUP BY 1),
h AS (SELECT v.entity, v.day, u.usual, u.total, v.day - CAST(row_number() OVER (PARTITION BY v.entity ORDER BY v.day) AS INTEGER) AS run FROM v JOIN u USING (entity) WHERE v.posts > 1.5 * u.usual),
k AS (SELECT entity, min(day) AS first_day, max(day) AS last_day, any_value(usual) AS usual, any_value(total) AS total FROM h GROUP BY entity, run),
p AS (SELECT k.entity, k.first_day, k.total, m.day BETWEEN k.first_day AND k.last_day AS inside, m.* EXCLUDE (entity) FROM k JOIN m USING (entity)),
n AS (SELECT entity, first_day, count(*) AS n, any_value(total) - count(*) AS m, arg_min(tweet_id, (-rt::BIGINT, tweet_id)) FILTER (WHERE rt IS NOT NULL) AS top_tweet_id FROM p WHERE inside GROUP BY 1, 2),
t AS (SELECT entity, first_day, hashtag, count(*) FILTER (WHERE inside) AS a, count(*) FILTER (WHERE NOT inside) AS b FROM (SELECT entity, first_day, inside, unnest(tags) AS hashtag FROM p) GROUP BY 1, 2, 3),
b AS (SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY entity, first_day ORDER BY a * m - b * n DESC, a DESC, hashtag) AS rn FROM t JOIN n USING (entity, first_day) WHERE a > 0) WHERE rn = 1)
SELECT k.entity, k.first_day, k.last_day, n.n AS posts, k.usual, b.hashtag, n.top_tweet_id FROM k JOIN n USING (entity, first_day) LEFT JOIN b USING (entity, first_day)
