WITH votes AS (
  SELECT tweet_id, annotator, arg_max(vote, (annotated_at, vote)) AS vote FROM (
    SELECT tweet_id, annotator, annotated_at, CASE lower(trim(label)) WHEN 'positive' THEN 'positive' WHEN 'negative' THEN 'negative' WHEN 'neutral' THEN 'neutral' WHEN 'pos' THEN 'positive' WHEN 'neg' THEN 'negative' WHEN 'neu' THEN 'neutral' END AS vote FROM sentiment_annotations) WHERE vote IS NOT NULL
  GROUP BY tweet_id, annotator), counts AS (
  SELECT tweet_id, count(*) AS votes, count(*) FILTER (WHERE vote = 'positive') AS p,
         count(*) FILTER (WHERE vote = 'neutral') AS u, count(*) FILTER (WHERE vote = 'negative') AS n FROM votes GROUP BY tweet_id),
majority AS (SELECT tweet_id, votes, CASE WHEN p > u AND p > n THEN 'positive' WHEN u > p AND u > n THEN 'neutral' WHEN n > p AND n > u THEN 'negative' END AS label FROM counts) SELECT tweet_id, votes, label FROM majority
