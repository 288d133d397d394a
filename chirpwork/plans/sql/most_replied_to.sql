SELECT in_reply_to_screen_name, count(*) AS count FROM tweets WHERE (in_reply_to_screen_name IS NOT NULL AND in_reply_to_screen_name <> 'NA') GROUP BY 1
