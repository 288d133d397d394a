SELECT tweet_id, user_id_str, screen_name, created_at, text, hashtags, retweet_count, favorite_count, in_reply_to_screen_name, lang, place_name, place_lat, place_lon, collected_at FROM tweets WHERE (screen_name IS NOT NULL AND screen_name <> 'NA') AND contains(lower(screen_name), lower('civic'))
