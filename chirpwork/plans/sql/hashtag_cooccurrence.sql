WITH p AS (SELECT row_number() OVER () AS rid, list_distinct(regexp_extract_all(lower(text), '(?:^|[^&\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1)) AS tags FROM tweets WHERE text IS NOT NULL),
u AS (SELECT rid, unnest(tags) AS h FROM p)
SELECT a.h AS hashtag_a, b.h AS hashtag_b, count(*) AS posts FROM u a JOIN u b ON a.rid = b.rid AND a.h < b.h GROUP BY 1, 2
