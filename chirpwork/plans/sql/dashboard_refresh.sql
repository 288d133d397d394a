SELECT 'languages' AS chart, rank AS position, 'count' AS series, lang AS label, count::DOUBLE AS value FROM (WITH c AS (SELECT lang, count(*) AS count FROM tweets WHERE (lang IS NOT NULL AND lang <> 'NA') GROUP BY lang)
SELECT CAST(row_number() OVER (ORDER BY count DESC, lang ASC) AS INTEGER) AS rank, lang, count
FROM c ORDER BY count DESC, lang ASC LIMIT 10)
UNION ALL
SELECT 'places' AS chart, rank AS position, 'count' AS series, place_name AS label, count::DOUBLE AS value FROM (WITH c AS (SELECT place_name, count(*) AS count FROM tweets WHERE (place_name IS NOT NULL AND place_name <> 'NA') GROUP BY place_name)
SELECT CAST(row_number() OVER (ORDER BY count DESC, place_name ASC) AS INTEGER) AS rank, place_name, count
FROM c ORDER BY count DESC, place_name ASC LIMIT 10)
UNION ALL
SELECT 'replied_to' AS chart, rank AS position, 'count' AS series, in_reply_to_screen_name AS label, count::DOUBLE AS value FROM (WITH c AS (SELECT in_reply_to_screen_name, count(*) AS count FROM tweets WHERE (in_reply_to_screen_name IS NOT NULL AND in_reply_to_screen_name <> 'NA') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, in_reply_to_screen_name ASC) AS INTEGER) AS rank, in_reply_to_screen_name, count
FROM c ORDER BY count DESC, in_reply_to_screen_name ASC LIMIT 10)
UNION ALL
SELECT 'authors' AS chart, rank AS position, 'count' AS series, screen_name AS label, count::DOUBLE AS value FROM (WITH c AS (SELECT user_id_str, screen_name, count(*) AS count FROM tweets WHERE user_id_str IS NOT NULL AND screen_name IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY count DESC, user_id_str, screen_name) AS INTEGER) AS rank, user_id_str, screen_name, count
FROM c ORDER BY count DESC, user_id_str, screen_name LIMIT 10)
UNION ALL
SELECT 'hashtags' AS chart, rank AS position, 'count' AS series, hashtag AS label, count::DOUBLE AS value FROM (WITH c AS (SELECT hashtag, count(*) AS count FROM (SELECT unnest(regexp_extract_all(lower(text), '(?:^|[^&\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1)) AS hashtag FROM tweets WHERE text IS NOT NULL) GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag ASC) AS INTEGER) AS rank, hashtag, count
FROM c ORDER BY count DESC, hashtag ASC LIMIT 10)
UNION ALL
SELECT 'days', CAST(row_number() OVER (ORDER BY created_at) AS INTEGER), 'count', strftime(created_at, '%Y-%m-%d'), count::DOUBLE FROM (SELECT CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) AS created_at, count(*) AS count FROM tweets WHERE CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-10-31' GROUP BY 1)
UNION ALL
SELECT 'weeks', CAST(row_number() OVER (ORDER BY year, week) AS INTEGER), 'count', printf('%04d-W%02d', year, week), count::DOUBLE FROM (SELECT CAST(isoyear(CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE)) AS INTEGER) AS year, CAST(week(CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE)) AS INTEGER) AS week, count(*) AS count FROM tweets WHERE CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-10-31' GROUP BY 1, 2)
UNION ALL
SELECT 'months', CAST(row_number() OVER (ORDER BY year, month) AS INTEGER), 'count', printf('%04d-%02d', year, month), count::DOUBLE FROM (SELECT CAST(year(CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE)) AS INTEGER) AS year, CAST(month(CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE)) AS INTEGER) AS month, count(*) AS count FROM tweets WHERE CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-10-31' GROUP BY 1, 2)
UNION ALL
SELECT 'themes', CAST(row_number() OVER (ORDER BY share DESC, theme) AS INTEGER), 'share', theme, share FROM (SELECT theme, total, 100.0::DOUBLE * total / sum(total) OVER () AS share FROM (WITH parsed AS (
  SELECT line AS raw_line,
         regexp_replace(line, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS t
  FROM hashtag_export_lines
), fields AS (
  SELECT raw_line, string_split(t, ',') AS parts FROM parsed WHERE t <> ''
), rows AS (
  SELECT regexp_replace(parts[1], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS hashtag,
         regexp_replace(parts[2], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS right_part,
         len(parts) AS n
  FROM fields
), export AS (
  SELECT hashtag, CAST(right_part AS BIGINT) AS count FROM rows
  WHERE n = 2 AND hashtag <> '' AND regexp_full_match(right_part, '[+-]?[0-9]+') AND try_cast(right_part AS BIGINT) IS NOT NULL
), rules AS (SELECT priority, theme, keyword FROM themes), tagged AS (SELECT (SELECT r.theme FROM rules r WHERE contains(lower(trim(hashtag)), r.keyword) ORDER BY r.priority, r.theme, r.keyword LIMIT 1) AS theme, count FROM export) SELECT theme, CAST(sum(count) AS BIGINT) AS total FROM tagged WHERE theme IS NOT NULL GROUP BY theme))
UNION ALL
SELECT 'candidates', CAST(dense_rank() OVER (ORDER BY entity) AS INTEGER), series, entity, value FROM (UNPIVOT (SELECT entity, positive, neutral, negative FROM (WITH lex AS (SELECT map(list(token), list(valence)) AS m FROM lexicon), s AS (SELECT t.*, (CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) / sqrt((CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) * (CASE WHEN t.text IS NULL THEN 0.0 ELSE list_reduce(list_transform(regexp_split_to_array(t.text, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+'), lambda t: coalesce(m[lower(regexp_replace(t, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g'))], 0.0)), lambda a, b: a + b, 0.0) END) + 15) AS sentiment FROM tweets t, lex), m AS (SELECT s.*, c.entity FROM s JOIN candidates c ON s.text IS NOT NULL AND len(list_filter(c.aliases, lambda a: contains(lower(s.text), a))) > 0),
a AS (SELECT entity, count(*) AS posts, count(*) FILTER (WHERE CASE WHEN sentiment > 0.05 THEN 'positive' WHEN sentiment < -0.05 THEN 'negative' ELSE 'neutral' END = 'positive') AS p,
      count(*) FILTER (WHERE CASE WHEN sentiment > 0.05 THEN 'positive' WHEN sentiment < -0.05 THEN 'negative' ELSE 'neutral' END = 'neutral') AS u, count(*) FILTER (WHERE CASE WHEN sentiment > 0.05 THEN 'positive' WHEN sentiment < -0.05 THEN 'negative' ELSE 'neutral' END = 'negative') AS n FROM m GROUP BY entity)
SELECT c.entity, coalesce(a.posts, 0) AS posts, CASE WHEN coalesce(a.posts, 0) > 0 THEN 100.0::DOUBLE * coalesce(a.p, 0) / coalesce(a.posts, 0) ELSE 0.0 END AS positive,
  CASE WHEN coalesce(a.posts, 0) > 0 THEN 100.0::DOUBLE * coalesce(a.u, 0) / coalesce(a.posts, 0) ELSE 0.0 END AS neutral, CASE WHEN coalesce(a.posts, 0) > 0 THEN 100.0::DOUBLE * coalesce(a.n, 0) / coalesce(a.posts, 0) ELSE 0.0 END AS negative
FROM candidates c LEFT JOIN a USING (entity))) ON positive, neutral, negative INTO NAME series VALUE value)
