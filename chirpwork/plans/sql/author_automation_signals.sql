WITH d AS (SELECT tweet_id, user_id_str, screen_name, created_at, text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, lang, place_name, place_lat, place_lon, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC NULLS LAST, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, user_id_str DESC NULLS LAST, screen_name DESC NULLS LAST, created_at DESC NULLS LAST, text DESC NULLS LAST, hashtags DESC NULLS LAST, in_reply_to_screen_name DESC NULLS LAST, lang DESC NULLS LAST, place_name DESC NULLS LAST, place_lat DESC NULLS LAST, place_lon DESC NULLS LAST) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1),
p AS (SELECT *, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS t, lower(trim(regexp_replace(regexp_replace(text, '&[\p{L}\p{N}_]+;', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS text_key FROM d WHERE user_id_str IS NOT NULL AND CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END IS NOT NULL),
g AS (SELECT *, epoch(t) - epoch(lag(t) OVER (PARTITION BY user_id_str ORDER BY t)) AS gap, count(*) OVER (PARTITION BY user_id_str, text_key) AS same FROM p),
b AS (SELECT user_id_str, max(n) AS busiest FROM (SELECT user_id_str, CAST(t AS DATE), count(*) AS n FROM p GROUP BY 1, 2) GROUP BY 1),
a AS (SELECT user_id_str, max(snapshot_at) AS at FROM user_snapshots GROUP BY 1),
c AS (SELECT s.user_id_str, max(followers_count) AS followers_count, max(friends_count) AS friends_count FROM user_snapshots s JOIN a ON s.user_id_str = a.user_id_str AND s.snapshot_at = a.at GROUP BY 1),
r AS (SELECT user_id_str, count(*) AS posts, count(DISTINCT CAST(t AS DATE)) AS active_days, CAST(count(DISTINCT hour(t)) AS INTEGER) AS active_hours, CAST(median(gap) AS DOUBLE) AS median_gap_seconds,
  count(*) FILTER (WHERE text_key <> '' AND same > 1) / count(*)::DOUBLE AS repeated_share,
  count(*) FILTER (WHERE in_reply_to_screen_name IS NOT NULL AND in_reply_to_screen_name <> 'NA') / count(*)::DOUBLE AS reply_share FROM g GROUP BY 1)
SELECT r.user_id_str, posts, active_days, busiest AS busiest_day_posts, active_hours, median_gap_seconds, repeated_share, reply_share, followers_count, friends_count
FROM r JOIN b USING (user_id_str) LEFT JOIN c USING (user_id_str)
