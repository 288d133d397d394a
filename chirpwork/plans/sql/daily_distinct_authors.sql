SELECT CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) AS created_at, count(*) AS posts, count(DISTINCT user_id_str) AS authors FROM tweets WHERE CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-10-31' GROUP BY 1
