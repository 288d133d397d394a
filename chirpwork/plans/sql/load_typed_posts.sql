SELECT tweet_id, CASE WHEN user_id_str <> 'NA' THEN user_id_str END AS user_id_str, CASE WHEN screen_name <> 'NA' THEN screen_name END AS screen_name, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS created_at, CASE WHEN text <> 'NA' THEN text END AS text,
  CASE WHEN (hashtags IS NOT NULL AND hashtags <> 'NA') THEN list_filter(string_split(hashtags, ' '), lambda x: x <> '') ELSE [] END AS hashtags,
  try_cast(regexp_extract(trim(retweet_count), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) AS retweet_count, try_cast(regexp_extract(trim(favorite_count), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) AS favorite_count, CASE WHEN in_reply_to_screen_name <> 'NA' THEN in_reply_to_screen_name END AS in_reply_to_screen_name, CASE WHEN lang <> 'NA' THEN lang END AS lang, CASE WHEN place_name <> 'NA' THEN place_name END AS place_name,
  CASE WHEN CASE WHEN regexp_full_match(trim(place_lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lat) AS DOUBLE)) THEN try_cast(trim(place_lat) AS DOUBLE) END BETWEEN -90 AND 90 THEN CASE WHEN regexp_full_match(trim(place_lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lat) AS DOUBLE)) THEN try_cast(trim(place_lat) AS DOUBLE) END END AS place_lat,
  CASE WHEN CASE WHEN regexp_full_match(trim(place_lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lon) AS DOUBLE)) THEN try_cast(trim(place_lon) AS DOUBLE) END BETWEEN -180 AND 180 THEN CASE WHEN regexp_full_match(trim(place_lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lon) AS DOUBLE)) THEN try_cast(trim(place_lon) AS DOUBLE) END END AS place_lon, collected_at
FROM tweets WHERE tweet_id IS NOT NULL AND CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END IS NOT NULL
