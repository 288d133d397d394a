WITH t AS (SELECT row_number() OVER () AS rid, text FROM tweets WHERE text IS NOT NULL),
m AS (SELECT t.rid, c.entity FROM t JOIN candidates c ON len(list_filter(c.aliases, lambda a: contains(lower(t.text), a))) > 0)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS posts FROM m a JOIN m b ON a.rid = b.rid AND a.entity < b.entity GROUP BY 1, 2
