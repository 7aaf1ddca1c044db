WITH s AS (SELECT member_id AS user_id,
             CAST(sum(order_amount) AS DOUBLE) / CAST(sum(product_amount) AS DOUBLE) AS paid_share
           FROM shop_orders GROUP BY member_id HAVING sum(product_amount) <> 0),
t AS (SELECT s.user_id, r.tag_id FROM s JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 26 AND level = 5 AND state <> -1) r ON CASE WHEN r.rule LIKE '>=%' THEN s.paid_share >= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '<=%' THEN s.paid_share <= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '>%' THEN s.paid_share > CAST(substr(r.rule, 2) AS DOUBLE)
     WHEN r.rule LIKE '<%' THEN s.paid_share < CAST(substr(r.rule, 2) AS DOUBLE)
     ELSE s.paid_share BETWEEN CAST(regexp_extract(r.rule, '^([0-9.]+)[-~]', 1) AS DOUBLE)
                  AND CAST(regexp_extract(r.rule, '[-~]([0-9.]+)$', 1) AS DOUBLE) END
      QUALIFY row_number() OVER (PARTITION BY s.user_id ORDER BY r.ord, r.tag_id) = 1)
SELECT s.user_id, s.paid_share, t.tag_id FROM s LEFT JOIN t USING (user_id)
