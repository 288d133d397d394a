WITH c AS (SELECT user_id_str, screen_name, count(*) AS count FROM tweets WHERE user_id_str IS NOT NULL AND screen_name IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY count DESC, user_id_str, screen_name) AS INTEGER) AS rank, user_id_str, screen_name, count
FROM c ORDER BY count DESC, user_id_str, screen_name LIMIT 10
