WITH r AS (SELECT tag_id, ord, CAST(split_part(rule, '-', 1) AS INTEGER) AS lo,
                  CAST(split_part(rule, '-', 2) AS INTEGER) AS hi FROM (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 16 AND level = 5 AND state <> -1))
SELECT m.id AS user_id, r.tag_id
FROM members m JOIN r ON (
  (r.lo <= r.hi AND CAST(strftime(m.birthday, '%m%d') AS INTEGER) BETWEEN r.lo AND r.hi) OR
  (r.lo > r.hi AND (CAST(strftime(m.birthday, '%m%d') AS INTEGER) >= r.lo
                    OR CAST(strftime(m.birthday, '%m%d') AS INTEGER) <= r.hi)))
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.tag_id) = 1
