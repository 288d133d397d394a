WITH d AS (SELECT created_at, hashtag, count(*) AS count FROM (SELECT CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) AS created_at, unnest(regexp_extract_all(lower(text), '(?:^|[^&\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1)) AS hashtag FROM tweets WHERE text IS NOT NULL AND CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-10-31') GROUP BY 1, 2),
g AS (SELECT d.created_at, d.hashtag, d.count, coalesce(p.count, 0) AS prev_count, d.count - coalesce(p.count, 0) AS growth
      FROM d LEFT JOIN d p ON p.hashtag = d.hashtag AND p.created_at = d.created_at - INTERVAL 1 DAY),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY created_at ORDER BY growth DESC, hashtag ASC) AS INTEGER) AS rank FROM g)
SELECT created_at, rank, hashtag, count, CAST(prev_count AS BIGINT) AS prev_count, CAST(growth AS BIGINT) AS growth FROM r WHERE rank <= 5
