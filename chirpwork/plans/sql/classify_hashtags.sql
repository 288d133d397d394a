WITH parsed AS (
  SELECT line AS raw_line,
         regexp_replace(line, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS t
  FROM hashtag_export_lines
), fields AS (
  SELECT raw_line, string_split(t, ',') AS parts FROM parsed WHERE t <> ''
), rows AS (
  SELECT regexp_replace(parts[1], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS hashtag,
         regexp_replace(parts[2], '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS right_part,
         len(parts) AS n
  FROM fields
), export AS (
  SELECT hashtag, CAST(right_part AS BIGINT) AS count FROM rows
  WHERE n = 2 AND hashtag <> '' AND regexp_full_match(right_part, '[+-]?[0-9]+') AND try_cast(right_part AS BIGINT) IS NOT NULL
), rules AS (SELECT priority, theme, keyword FROM themes), h AS (SELECT DISTINCT hashtag FROM export) SELECT hashtag, (SELECT r.theme FROM rules r WHERE contains(lower(trim(hashtag)), r.keyword) ORDER BY r.priority, r.theme, r.keyword LIMIT 1) AS theme FROM h
