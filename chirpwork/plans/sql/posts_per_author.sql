SELECT user_id_str, screen_name, count(*) AS count FROM tweets WHERE user_id_str IS NOT NULL AND screen_name IS NOT NULL GROUP BY 1, 2
