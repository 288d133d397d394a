SELECT CAST(row_number() OVER (ORDER BY CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END ASC NULLS LAST, tweet_id ASC NULLS LAST, collected_at ASC NULLS LAST) AS BIGINT) AS position, tweet_id, user_id_str, screen_name, created_at, text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, lang, place_name, place_lat, place_lon, collected_at
FROM tweets WHERE (screen_name IS NOT NULL AND screen_name <> 'NA') AND contains(lower(screen_name), lower('civic'))
ORDER BY CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END ASC NULLS LAST, tweet_id ASC NULLS LAST, collected_at ASC NULLS LAST LIMIT 100
