WITH RECURSIVE d AS (SELECT tweet_id, user_id_str, screen_name, created_at, text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, lang, place_name, place_lat, place_lon, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC NULLS LAST, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, user_id_str DESC NULLS LAST, screen_name DESC NULLS LAST, created_at DESC NULLS LAST, text DESC NULLS LAST, hashtags DESC NULLS LAST, in_reply_to_screen_name DESC NULLS LAST, lang DESC NULLS LAST, place_name DESC NULLS LAST, place_lat DESC NULLS LAST, place_lon DESC NULLS LAST) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1),
p AS (SELECT user_id_str AS u, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS t, list_sort(list_distinct(regexp_extract_all(lower(text), '(?:^|[^&\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1))) AS tags FROM d WHERE user_id_str IS NOT NULL),
k AS (SELECT * FROM p WHERE len(tags) >= 2 AND t IS NOT NULL),
e AS (SELECT a.u AS account_a, b.u AS account_b, count(DISTINCT a.tags) AS combinations FROM k a JOIN k b ON a.tags = b.tags AND a.u < b.u AND abs(epoch(a.t) - epoch(b.t)) <= 3600 GROUP BY 1, 2 HAVING count(DISTINCT a.tags) >= 2),
b AS (SELECT account_a AS x, account_b AS y FROM e UNION ALL SELECT account_b, account_a FROM e),
r AS (SELECT x, x AS y FROM b UNION SELECT r.x, b.y FROM r JOIN b ON r.y = b.x),
g AS (SELECT x, min(y) AS group_id, count(*) AS group_size FROM r GROUP BY 1)
SELECT account_a, account_b, combinations, group_id, group_size FROM e JOIN g ON g.x = e.account_a
