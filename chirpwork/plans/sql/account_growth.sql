SELECT user_id_str, count(*) AS snapshots,
  arg_min(followers_count, (snapshot_at, followers_count)) FILTER (WHERE followers_count IS NOT NULL) AS followers_first,
  arg_max(followers_count, (snapshot_at, followers_count)) FILTER (WHERE followers_count IS NOT NULL) AS followers_last,
  arg_max(followers_count, (snapshot_at, followers_count)) FILTER (WHERE followers_count IS NOT NULL)
    - arg_min(followers_count, (snapshot_at, followers_count)) FILTER (WHERE followers_count IS NOT NULL) AS followers_change,
  arg_min(friends_count, (snapshot_at, friends_count)) FILTER (WHERE friends_count IS NOT NULL) AS friends_first,
  arg_max(friends_count, (snapshot_at, friends_count)) FILTER (WHERE friends_count IS NOT NULL) AS friends_last,
  arg_max(friends_count, (snapshot_at, friends_count)) FILTER (WHERE friends_count IS NOT NULL)
    - arg_min(friends_count, (snapshot_at, friends_count)) FILTER (WHERE friends_count IS NOT NULL) AS friends_change
FROM user_snapshots GROUP BY user_id_str
