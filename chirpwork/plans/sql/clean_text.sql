SELECT tweet_id, collected_at, trim(regexp_replace(regexp_replace(text, '&[\p{L}\p{N}_]+;', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' ') AS text_clean FROM tweets
