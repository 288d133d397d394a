WITH k AS (SELECT lower(trim(regexp_replace(regexp_replace(text, '&[\p{L}\p{N}_]+;', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS text_key, user_id_str FROM tweets WHERE text IS NOT NULL)
SELECT text_key, count(DISTINCT user_id_str) AS authors, count(*) AS posts FROM k WHERE text_key <> '' GROUP BY text_key HAVING count(DISTINCT user_id_str) >= 3
