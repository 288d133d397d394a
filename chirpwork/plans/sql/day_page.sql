WITH d AS (
  SELECT created_at, text, hashtags, retweet_count,
         row_number() OVER (ORDER BY CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END ASC NULLS LAST, tweet_id ASC NULLS LAST, collected_at ASC NULLS LAST) AS position
  FROM tweets WHERE CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END >= TIMESTAMP '2020-10-10 00:00:00' AND CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END < TIMESTAMP '2020-10-11 00:00:00')
SELECT CAST(position AS BIGINT) AS position, created_at, text, hashtags, retweet_count FROM d
WHERE position BETWEEN 1 AND 20 AND created_at IS NOT NULL AND text IS NOT NULL AND hashtags IS NOT NULL AND retweet_count IS NOT NULL
