SELECT count(*) AS total, count(*) FILTER (WHERE (text IS NOT NULL AND (contains(lower(text), lower('lena port')) OR contains(lower(text), lower('port'))))) AS matched FROM tweets
