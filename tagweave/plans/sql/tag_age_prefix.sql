SELECT m.id AS user_id, r.tag_id
FROM members m JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 11 AND level = 5 AND state <> -1) r ON starts_with(strftime(m.birthday, '%Y%m%d'), left(r.rule, 3))
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.tag_id) = 1
