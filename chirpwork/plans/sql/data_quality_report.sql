SELECT 'tweet_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tweet_id IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS invalid_count FROM tweets
UNION ALL
SELECT 'user_id_str' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id_str IS NULL) AS null_count, count(*) FILTER (WHERE user_id_str = 'NA') AS na_count, CAST(0 AS BIGINT) AS invalid_count FROM tweets
UNION ALL
SELECT 'screen_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE screen_name IS NULL) AS null_count, count(*) FILTER (WHERE screen_name = 'NA') AS na_count, CAST(0 AS BIGINT) AS invalid_count FROM tweets
UNION ALL
SELECT 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(*) FILTER (WHERE created_at = 'NA') AS na_count, count(*) FILTER (WHERE created_at IS NOT NULL AND created_at <> 'NA' AND NOT regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) AS invalid_count FROM tweets
UNION ALL
SELECT 'text' AS column_name, count(*) AS rows, count(*) FILTER (WHERE text IS NULL) AS null_count, count(*) FILTER (WHERE text = 'NA') AS na_count, count(*) FILTER (WHERE text IS NOT NULL AND text <> 'NA' AND trim(text) = '') AS invalid_count FROM tweets
UNION ALL
SELECT 'hashtags' AS column_name, count(*) AS rows, count(*) FILTER (WHERE hashtags IS NULL) AS null_count, count(*) FILTER (WHERE hashtags = 'NA') AS na_count, CAST(0 AS BIGINT) AS invalid_count FROM tweets
UNION ALL
SELECT 'retweet_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE retweet_count IS NULL) AS null_count, count(*) FILTER (WHERE retweet_count = 'NA') AS na_count, count(*) FILTER (WHERE retweet_count IS NOT NULL AND retweet_count <> 'NA' AND try_cast(regexp_extract(trim(retweet_count), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) IS NULL) AS invalid_count FROM tweets
UNION ALL
SELECT 'favorite_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE favorite_count IS NULL) AS null_count, count(*) FILTER (WHERE favorite_count = 'NA') AS na_count, count(*) FILTER (WHERE favorite_count IS NOT NULL AND favorite_count <> 'NA' AND try_cast(regexp_extract(trim(favorite_count), '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) IS NULL) AS invalid_count FROM tweets
UNION ALL
SELECT 'in_reply_to_screen_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE in_reply_to_screen_name IS NULL) AS null_count, count(*) FILTER (WHERE in_reply_to_screen_name = 'NA') AS na_count, CAST(0 AS BIGINT) AS invalid_count FROM tweets
UNION ALL
SELECT 'lang' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lang IS NULL) AS null_count, count(*) FILTER (WHERE lang = 'NA') AS na_count, CAST(0 AS BIGINT) AS invalid_count FROM tweets
UNION ALL
SELECT 'place_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE place_name IS NULL) AS null_count, count(*) FILTER (WHERE place_name = 'NA') AS na_count, CAST(0 AS BIGINT) AS invalid_count FROM tweets
UNION ALL
SELECT 'place_lat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE place_lat IS NULL) AS null_count, count(*) FILTER (WHERE place_lat = 'NA') AS na_count, count(*) FILTER (WHERE place_lat IS NOT NULL AND place_lat <> 'NA' AND coalesce(CASE WHEN regexp_full_match(trim(place_lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lat) AS DOUBLE)) THEN try_cast(trim(place_lat) AS DOUBLE) END NOT BETWEEN -90 AND 90, true)) AS invalid_count FROM tweets
UNION ALL
SELECT 'place_lon' AS column_name, count(*) AS rows, count(*) FILTER (WHERE place_lon IS NULL) AS null_count, count(*) FILTER (WHERE place_lon = 'NA') AS na_count, count(*) FILTER (WHERE place_lon IS NOT NULL AND place_lon <> 'NA' AND coalesce(CASE WHEN regexp_full_match(trim(place_lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lon) AS DOUBLE)) THEN try_cast(trim(place_lon) AS DOUBLE) END NOT BETWEEN -180 AND 180, true)) AS invalid_count FROM tweets
UNION ALL
SELECT 'collected_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE collected_at IS NULL) AS null_count, CAST(0 AS BIGINT) AS na_count, CAST(0 AS BIGINT) AS invalid_count FROM tweets
