WITH t AS (
  SELECT tweet_id, place_name, place_lat, place_lon,
         (place_lat IS NOT NULL AND place_lat <> 'NA') AS lp, (place_lon IS NOT NULL AND place_lon <> 'NA') AS op, CASE WHEN regexp_full_match(trim(place_lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lat) AS DOUBLE)) THEN try_cast(trim(place_lat) AS DOUBLE) END AS la, CASE WHEN regexp_full_match(trim(place_lon), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(trim(place_lon) AS DOUBLE)) THEN try_cast(trim(place_lon) AS DOUBLE) END AS lo FROM tweets),
r AS (SELECT *, CASE WHEN (lp AND la IS NULL) OR (op AND lo IS NULL) OR (lp <> op) THEN 'unparseable'
                     WHEN la NOT BETWEEN -90 AND 90 OR lo NOT BETWEEN -180 AND 180 THEN 'out_of_range' END AS reason FROM t WHERE lp OR op)
SELECT tweet_id, place_name, place_lat, place_lon, reason FROM r WHERE reason IS NOT NULL
