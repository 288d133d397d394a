SELECT lower(screen_name) AS source, lower(in_reply_to_screen_name) AS target, count(*) AS replies FROM tweets WHERE (screen_name IS NOT NULL AND screen_name <> 'NA') AND (in_reply_to_screen_name IS NOT NULL AND in_reply_to_screen_name <> 'NA') GROUP BY 1, 2
