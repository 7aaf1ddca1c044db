WITH s AS (SELECT member_id, floor(avg(order_amount)) AS a, floor(max(order_amount)) AS x
           FROM shop_orders GROUP BY member_id)
SELECT * FROM (SELECT s.member_id AS user_id, 23 AS parent_id, r.tag_id FROM s JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 23 AND level = 5 AND state <> -1) r ON CASE WHEN r.rule LIKE '>=%' THEN s.a >= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '<=%' THEN s.a <= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '>%' THEN s.a > CAST(substr(r.rule, 2) AS DOUBLE)
     WHEN r.rule LIKE '<%' THEN s.a < CAST(substr(r.rule, 2) AS DOUBLE)
     ELSE s.a BETWEEN CAST(regexp_extract(r.rule, '^([0-9.]+)[-~]', 1) AS DOUBLE)
                  AND CAST(regexp_extract(r.rule, '[-~]([0-9.]+)$', 1) AS DOUBLE) END
  QUALIFY row_number() OVER (PARTITION BY s.member_id ORDER BY r.ord, r.tag_id) = 1)
UNION ALL
SELECT * FROM (SELECT s.member_id AS user_id, 24 AS parent_id, r.tag_id FROM s JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 24 AND level = 5 AND state <> -1) r ON CASE WHEN r.rule LIKE '>=%' THEN s.x >= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '<=%' THEN s.x <= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '>%' THEN s.x > CAST(substr(r.rule, 2) AS DOUBLE)
     WHEN r.rule LIKE '<%' THEN s.x < CAST(substr(r.rule, 2) AS DOUBLE)
     ELSE s.x BETWEEN CAST(regexp_extract(r.rule, '^([0-9.]+)[-~]', 1) AS DOUBLE)
                  AND CAST(regexp_extract(r.rule, '[-~]([0-9.]+)$', 1) AS DOUBLE) END
  QUALIFY row_number() OVER (PARTITION BY s.member_id ORDER BY r.ord, r.tag_id) = 1)
