WITH d AS (SELECT DISTINCT user_id_str, snapshot_at, screen_name, display_name, description, location, followers_count, friends_count, verified, account_created_at FROM user_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id_str ORDER BY snapshot_at DESC NULLS LAST, screen_name DESC NULLS LAST, display_name DESC NULLS LAST, description DESC NULLS LAST, location DESC NULLS LAST, followers_count DESC NULLS LAST, friends_count DESC NULLS LAST, verified DESC NULLS LAST, account_created_at DESC NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY user_id_str) AS snapshots FROM d)
SELECT user_id_str, snapshot_at, screen_name, display_name, description, location, followers_count, friends_count, verified, account_created_at, snapshots FROM r WHERE rn = 1
