SELECT * FROM (SELECT m.id AS user_id, 10 AS parent_id, r.tag_id
FROM members m JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 10 AND level = 5 AND state <> -1) r ON CAST(m.gender AS VARCHAR) = r.rule
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.tag_id) = 1)
UNION ALL
SELECT * FROM (SELECT m.id AS user_id, 12 AS parent_id, r.tag_id
FROM members m JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 12 AND level = 5 AND state <> -1) r ON CAST(m.job AS VARCHAR) = r.rule
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.tag_id) = 1)
UNION ALL
SELECT * FROM (SELECT m.id AS user_id, 13 AS parent_id, r.tag_id
FROM members m JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 13 AND level = 5 AND state <> -1) r ON CAST(m.marriage AS VARCHAR) = r.rule
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.tag_id) = 1)
UNION ALL
SELECT * FROM (SELECT m.id AS user_id, 14 AS parent_id, r.tag_id
FROM members m JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 14 AND level = 5 AND state <> -1) r ON CAST(m.political_face AS VARCHAR) = r.rule
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.tag_id) = 1)
UNION ALL
SELECT * FROM (SELECT m.id AS user_id, 17 AS parent_id, r.tag_id
FROM members m JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 17 AND level = 5 AND state <> -1) r ON CAST(m.education AS VARCHAR) = r.rule
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.tag_id) = 1)
