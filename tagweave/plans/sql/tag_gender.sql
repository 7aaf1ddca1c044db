SELECT m.id AS user_id, r.tag_id
FROM members m JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 10 AND level = 5 AND state <> -1) r ON CAST(m.gender AS VARCHAR) = r.rule
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.tag_id) = 1
