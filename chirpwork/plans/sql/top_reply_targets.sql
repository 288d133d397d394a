WITH c AS (SELECT in_reply_to_screen_name, count(*) AS count FROM tweets WHERE (in_reply_to_screen_name IS NOT NULL AND in_reply_to_screen_name <> 'NA') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, in_reply_to_screen_name ASC) AS INTEGER) AS rank, in_reply_to_screen_name, count
FROM c ORDER BY count DESC, in_reply_to_screen_name ASC LIMIT 10
