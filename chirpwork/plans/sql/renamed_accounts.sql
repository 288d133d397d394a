SELECT user_id_str, CAST(count(DISTINCT screen_name) AS INTEGER) AS name_count, list_sort(list(DISTINCT screen_name)) AS names, count(*) AS posts
FROM tweets WHERE user_id_str IS NOT NULL AND (screen_name IS NOT NULL AND screen_name <> 'NA') GROUP BY user_id_str HAVING count(DISTINCT screen_name) >= 2
