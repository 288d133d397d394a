WITH rules AS (SELECT priority, theme, keyword FROM themes), hc AS (SELECT hashtag, count(*) AS count FROM (SELECT unnest(regexp_extract_all(lower(text), '(?:^|[^&\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1)) AS hashtag FROM tweets WHERE text IS NOT NULL) GROUP BY hashtag), tagged AS (SELECT (SELECT r.theme FROM rules r WHERE contains(lower(trim(hashtag)), r.keyword) ORDER BY r.priority, r.theme, r.keyword LIMIT 1) AS theme, count FROM hc),
tot AS (SELECT theme, CAST(sum(count) AS BIGINT) AS total FROM tagged WHERE theme IS NOT NULL GROUP BY theme)
SELECT theme, total, 100.0::DOUBLE * total / sum(total) OVER () AS share FROM tot
