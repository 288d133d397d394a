WITH d AS (SELECT DISTINCT user_id_str, snapshot_at, screen_name, display_name, location, verified FROM user_snapshots),
l AS (SELECT *, row_number() OVER w AS rn, lag(screen_name) OVER w AS prev_screen_name, lag(display_name) OVER w AS prev_display_name, lag(location) OVER w AS prev_location, lag(verified) OVER w AS prev_verified FROM d WINDOW w AS (PARTITION BY user_id_str ORDER BY snapshot_at, screen_name ASC NULLS FIRST, display_name ASC NULLS FIRST, location ASC NULLS FIRST, verified ASC NULLS FIRST)),
s AS (SELECT * FROM l WHERE rn = 1 OR screen_name IS DISTINCT FROM prev_screen_name OR display_name IS DISTINCT FROM prev_display_name OR location IS DISTINCT FROM prev_location OR verified IS DISTINCT FROM prev_verified),
v AS (SELECT user_id_str, screen_name, display_name, location, verified, snapshot_at AS valid_from, lead(snapshot_at) OVER (PARTITION BY user_id_str ORDER BY snapshot_at, screen_name ASC NULLS FIRST, display_name ASC NULLS FIRST, location ASC NULLS FIRST, verified ASC NULLS FIRST) AS valid_to FROM s)
SELECT user_id_str, screen_name, display_name, location, verified, valid_from, valid_to, valid_to IS NULL AS is_current FROM v
