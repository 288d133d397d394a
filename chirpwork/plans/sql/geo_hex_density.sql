WITH g AS (SELECT place_name, place_lat AS lat_text, place_lon AS lon_text, CASE WHEN regexp_full_match(trim(place_lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lat) AS DOUBLE)) THEN try_cast(trim(place_lat) AS DOUBLE) END AS place_lat, CASE WHEN regexp_full_match(trim(place_lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lon) AS DOUBLE)) THEN try_cast(trim(place_lon) AS DOUBLE) END AS place_lon, count(place_name) AS tweet_count
FROM tweets WHERE place_lat IS NOT NULL AND place_lon IS NOT NULL GROUP BY place_name, tweets.place_lat, tweets.place_lon),
c AS (SELECT avg(place_lat) AS lat0 FROM g WHERE place_lat IS NOT NULL AND place_lon IS NOT NULL),
p AS (SELECT 6371000.0 * radians(place_lon) * cos(radians(c.lat0)) AS x, 6371000.0 * radians(place_lat) AS y FROM g, c
      WHERE place_lat IS NOT NULL AND place_lon IS NOT NULL AND place_lat BETWEEN -90 AND 90 AND place_lon BETWEEN -180 AND 180),
a AS (SELECT (sqrt(3.0) / 3.0 * x - y / 3.0) / 10000.0 AS q, (2.0 / 3.0 * y) / 10000.0 AS r FROM p),
b AS (SELECT q, r, -q - r AS s, floor(q + 0.5) AS rq, floor(r + 0.5) AS rr, floor(-q - r + 0.5) AS rs FROM a),
h AS (SELECT CASE WHEN abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s) THEN -rr - rs ELSE rq END AS hq,
             CASE WHEN NOT (abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s)) AND abs(rr - r) > abs(rs - s) THEN -rq - rs ELSE rr END AS hr FROM b)
SELECT CAST(hq AS BIGINT) AS hex_q, CAST(hr AS BIGINT) AS hex_r, count(*) AS points FROM h GROUP BY 1, 2
