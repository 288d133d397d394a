WITH d AS (SELECT tweet_id, user_id_str, screen_name, created_at, text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, lang, place_name, place_lat, place_lon, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC NULLS LAST, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, user_id_str DESC NULLS LAST, screen_name DESC NULLS LAST, created_at DESC NULLS LAST, text DESC NULLS LAST, hashtags DESC NULLS LAST, in_reply_to_screen_name DESC NULLS LAST, lang DESC NULLS LAST, place_name DESC NULLS LAST, place_lat DESC NULLS LAST, place_lon DESC NULLS LAST) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1),
p AS (SELECT *, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS t FROM d),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id_str, snapshot_at ORDER BY screen_name DESC NULLS LAST, followers_count DESC NULLS LAST, friends_count DESC NULLS LAST, verified DESC NULLS LAST, location DESC NULLS LAST) AS rn FROM user_snapshots) WHERE rn = 1)
SELECT p.tweet_id, p.user_id_str, p.screen_name, p.created_at, p.text, p.hashtags, p.retweet_count, p.favorite_count, p.in_reply_to_screen_name, p.lang, p.place_name, p.place_lat, p.place_lon, p.collected_at,
  s.snapshot_at AS profile_at, s.location AS profile_location, s.followers_count AS profile_followers, s.friends_count AS profile_friends, s.verified AS profile_verified
FROM p ASOF LEFT JOIN s ON p.user_id_str = s.user_id_str AND p.t >= s.snapshot_at
