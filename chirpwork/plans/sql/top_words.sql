WITH c AS (WITH w AS (SELECT unnest(string_split(trim(regexp_replace(regexp_replace(text, '&[\p{L}\p{N}_]+;', '', 'g'), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' '), ' ')) AS words FROM tweets WHERE (text IS NOT NULL AND (regexp_matches(text, '(?i)velden') OR regexp_matches(text, '(?i)o[''’]mallory'))))
SELECT words, count(*) AS count FROM w WHERE words NOT IN (SELECT word FROM stop_words) GROUP BY words)
SELECT CAST(row_number() OVER (ORDER BY count DESC, words ASC) AS INTEGER) AS rank, words, count
FROM c ORDER BY count DESC, words ASC LIMIT 10
