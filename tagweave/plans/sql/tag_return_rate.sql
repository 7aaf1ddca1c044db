WITH s AS (SELECT member_id AS user_id,
             count(*) FILTER (WHERE after_sale_status IN (1, 2)) / count(*) AS share
           FROM (SELECT g.*, o.member_id FROM order_goods g JOIN shop_orders o ON g.c_order_sn = o.order_sn) WHERE after_sale_status IS NOT NULL GROUP BY member_id)
SELECT * FROM (SELECT s.user_id,
  (SELECT id FROM tag_catalog WHERE pid = 25 AND level = 5 AND state <> -1 AND rule =
     CASE WHEN s.share >= 0.2 THEN 'high' WHEN s.share >= 0.05 THEN 'medium' ELSE 'low' END) AS tag_id,
  s.share
FROM s) WHERE tag_id IS NOT NULL
