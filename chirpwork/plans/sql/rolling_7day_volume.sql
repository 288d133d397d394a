WITH days AS (SELECT CAST(d AS DATE) AS created_at FROM range(DATE '2020-10-01', DATE '2020-11-01', INTERVAL 1 DAY) r(d)),
daily AS (SELECT CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) AS created_at, count(*) AS count FROM tweets WHERE CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(created_at AS TIMESTAMP) END AS DATE) BETWEEN DATE '2020-10-01' AND DATE '2020-10-31' GROUP BY 1),
filled AS (SELECT days.created_at, coalesce(daily.count, 0) AS count FROM days LEFT JOIN daily USING (created_at))
SELECT created_at, CAST(count AS BIGINT) AS count,
  CAST(sum(count) OVER (ORDER BY created_at ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_sum,
  sum(count) OVER (ORDER BY created_at ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / CAST(least(7, datediff('day', DATE '2020-10-01', created_at) + 1) AS DOUBLE) AS rolling_avg
FROM filled
