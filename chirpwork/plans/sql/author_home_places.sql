WITH d AS (SELECT tweet_id, user_id_str, screen_name, created_at, text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, lang, place_name, place_lat, place_lon, collected_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC NULLS LAST, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, user_id_str DESC NULLS LAST, screen_name DESC NULLS LAST, created_at DESC NULLS LAST, text DESC NULLS LAST, hashtags DESC NULLS LAST, in_reply_to_screen_name DESC NULLS LAST, lang DESC NULLS LAST, place_name DESC NULLS LAST, place_lat DESC NULLS LAST, place_lon DESC NULLS LAST) AS rn
  FROM tweets WHERE tweet_id IS NOT NULL) WHERE rn = 1),
p AS (SELECT user_id_str, nullif(nullif(lower(trim(place_name)), ''), 'na') AS place,
  CASE WHEN regexp_full_match(trim(place_lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(trim(place_lat) AS DOUBLE) BETWEEN -90 AND 90 THEN try_cast(trim(place_lat) AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match(trim(place_lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(trim(place_lon) AS DOUBLE) BETWEEN -180 AND 180 THEN try_cast(trim(place_lon) AS DOUBLE) END AS lon FROM d),
g AS (SELECT place, avg(lat) FILTER (WHERE lon IS NOT NULL) AS home_lat, avg(lon) FILTER (WHERE lat IS NOT NULL) AS home_lon FROM p WHERE place IS NOT NULL GROUP BY 1),
t AS (SELECT user_id_str, place FROM (SELECT user_id_str, place, row_number() OVER (PARTITION BY user_id_str ORDER BY count(*) DESC, place) AS rn FROM p WHERE place IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
s AS (SELECT user_id_str, place FROM (SELECT u.user_id_str, g.place, row_number() OVER (PARTITION BY u.user_id_str ORDER BY u.snapshot_at DESC, g.place) AS rn FROM user_snapshots u JOIN g ON lower(trim(u.location)) = g.place) WHERE rn = 1)
SELECT a.user_id_str, coalesce(t.place, s.place) AS home_place, CASE WHEN t.place IS NOT NULL THEN 'posts' WHEN s.place IS NOT NULL THEN 'profile' END AS source, g.home_lat, g.home_lon
FROM (SELECT DISTINCT user_id_str FROM p WHERE user_id_str IS NOT NULL) a LEFT JOIN t USING (user_id_str) LEFT JOIN s USING (user_id_str) LEFT JOIN g ON g.place = coalesce(t.place, s.place)
