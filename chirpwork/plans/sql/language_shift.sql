WITH k AS (
  SELECT user_id_str, CAST(isoyear(CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE)) AS INTEGER) AS year, CAST(week(CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE)) AS INTEGER) AS week, lang
  FROM tweets WHERE user_id_str IS NOT NULL AND lang IS NOT NULL AND lang <> 'NA' AND CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) IS NOT NULL),
c AS (SELECT user_id_str, year, week, lang, count(*) AS n FROM k GROUP BY ALL),
w AS (SELECT user_id_str, year, week, CAST(sum(n) AS BIGINT) AS posts, arg_min(lang, (-n, lang)) AS top_lang FROM c GROUP BY ALL),
l AS (SELECT *, lag(top_lang) OVER (PARTITION BY user_id_str ORDER BY year, week) AS prev_top_lang FROM w)
SELECT user_id_str, year, week, posts, top_lang, prev_top_lang, coalesce(prev_top_lang IS NOT NULL AND prev_top_lang <> top_lang, false) AS switched FROM l
