SELECT CAST(CASE WHEN regexp_full_match(t.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(t.created_at AS TIMESTAMP) END AS DATE) AS created_at, c.entity, count(*) AS posts
FROM tweets t JOIN candidates c ON t.text IS NOT NULL AND len(list_filter(c.aliases, lambda a: contains(lower(t.text), a))) > 0
WHERE CAST(CASE WHEN regexp_full_match(t.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(t.created_at AS TIMESTAMP) END AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-10-31' GROUP BY 1, 2
