WITH g AS (SELECT place_name, place_lat AS lat_text, place_lon AS lon_text, CASE WHEN regexp_full_match(trim(place_lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lat) AS DOUBLE)) THEN try_cast(trim(place_lat) AS DOUBLE) END AS place_lat, CASE WHEN regexp_full_match(trim(place_lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lon) AS DOUBLE)) THEN try_cast(trim(place_lon) AS DOUBLE) END AS place_lon, count(place_name) AS tweet_count
FROM tweets WHERE place_lat IS NOT NULL AND place_lon IS NOT NULL GROUP BY place_name, tweets.place_lat, tweets.place_lon) SELECT avg(place_lat) AS center_lat, avg(place_lon) AS center_lon, count(*) AS points FROM g WHERE place_lat IS NOT NULL AND place_lon IS NOT NULL
