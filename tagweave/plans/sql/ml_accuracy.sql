WITH s AS (SELECT member_id AS user_id, sum(CASE WHEN lower(trim(og_color)) IN ('pink', 'purple', 'rose', 'champagne')
       OR lower(trim(product_type)) IN ('hair_dryer', 'beauty_device', 'juicer') THEN 1 ELSE 0 END) / count(*) AS share1 FROM (SELECT g.*, o.member_id FROM order_goods g JOIN shop_orders o ON g.c_order_sn = o.order_sn) GROUP BY 1),
v AS (SELECT user_id, share1,
  CASE WHEN share1 >= 0.6 THEN '2' WHEN 1 - share1 >= 0.6 THEN '1' END AS rule FROM s),
c AS (SELECT CASE WHEN CAST(v.rule AS INTEGER) = m.gender THEN 1 ELSE 0 END AS ok
      FROM v JOIN members m ON m.id = v.user_id WHERE v.rule IS NOT NULL AND m.gender IN (1, 2)
        AND EXISTS (SELECT 1 FROM tag_catalog t WHERE t.pid = 28 AND t.level = 5 AND t.state <> -1 AND t.rule = v.rule))
SELECT count(*) AS n, avg(ok) AS accuracy, 1 - avg(ok) AS error FROM c
