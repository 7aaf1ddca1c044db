SELECT m.id AS user_id, r.tag_id
FROM members m JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 11 AND level = 5 AND state <> -1) r
  ON CAST(strftime(m.birthday, '%Y%m%d') AS INTEGER)
     BETWEEN CAST(split_part(r.rule, '-', 1) AS INTEGER) AND CAST(split_part(r.rule, '-', 2) AS INTEGER)
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.tag_id) = 1
