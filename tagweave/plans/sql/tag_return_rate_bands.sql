WITH s AS (SELECT o.member_id AS user_id, count(*) FILTER (WHERE g.after_sale_status IN (1, 2)) / count(*) AS share
           FROM order_goods g JOIN shop_orders o ON g.c_order_sn = o.order_sn WHERE g.after_sale_status IS NOT NULL GROUP BY 1),
r AS (SELECT id AS tag_id, ord, trim(rule) AS rule, regexp_extract_all(rule, '[0-9.]+') AS x
      FROM tag_catalog_next WHERE pid = 25 AND level = 5 AND state <> -1 AND rule IS NOT NULL)
SELECT s.user_id, r.tag_id, s.share FROM s JOIN r ON CASE
  WHEN r.rule LIKE '>=%' THEN s.share >= CAST(x[1] AS DOUBLE) WHEN r.rule LIKE '<=%' THEN s.share <= CAST(x[1] AS DOUBLE)
  WHEN r.rule LIKE '>%' THEN s.share > CAST(x[1] AS DOUBLE) WHEN r.rule LIKE '<%' THEN s.share < CAST(x[1] AS DOUBLE)
  ELSE s.share BETWEEN CAST(x[1] AS DOUBLE) AND CAST(x[2] AS DOUBLE) END
QUALIFY row_number() OVER (PARTITION BY s.user_id ORDER BY r.ord, r.tag_id) = 1
