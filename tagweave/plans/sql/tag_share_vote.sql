WITH s AS (SELECT member_id AS user_id, sum(CASE WHEN lower(trim(og_color)) IN ('pink', 'purple', 'rose', 'champagne')
       OR lower(trim(product_type)) IN ('hair_dryer', 'beauty_device', 'juicer') THEN 1 ELSE 0 END) / count(*) AS share1 FROM (SELECT g.*, o.member_id FROM order_goods g JOIN shop_orders o ON g.c_order_sn = o.order_sn) GROUP BY 1)
SELECT user_id, share1,
  CASE WHEN share1 >= 0.6 THEN (SELECT id FROM tag_catalog WHERE pid = 28 AND level = 5 AND state <> -1 AND rule = '2' ORDER BY ord, id LIMIT 1)
       WHEN 1 - share1 >= 0.6 THEN (SELECT id FROM tag_catalog WHERE pid = 28 AND level = 5 AND state <> -1 AND rule = '1' ORDER BY ord, id LIMIT 1)
  END AS tag_id
FROM s
