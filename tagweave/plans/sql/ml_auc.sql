WITH s AS (SELECT member_id AS user_id, sum(CASE WHEN lower(trim(og_color)) IN ('pink', 'purple', 'rose', 'champagne')
       OR lower(trim(product_type)) IN ('hair_dryer', 'beauty_device', 'juicer') THEN 1 ELSE 0 END) / count(*) AS share1 FROM (SELECT g.*, o.member_id FROM order_goods g JOIN shop_orders o ON g.c_order_sn = o.order_sn) GROUP BY 1),
v AS (SELECT user_id, share1,
  CASE WHEN share1 >= 0.6 THEN '2' WHEN 1 - share1 >= 0.6 THEN '1' END AS rule FROM s),
x AS (SELECT v.share1 AS s, CASE WHEN m.gender = 2 THEN 1 ELSE 0 END AS y FROM v JOIN members m ON m.id = v.user_id
      WHERE m.gender IN (1, 2) AND v.share1 IS NOT NULL),
r AS (SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS rk FROM x),
t AS (SELECT sum(y) AS p, count(*) - sum(y) AS n, sum(rk) FILTER (WHERE y = 1) AS rp FROM r)
SELECT CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives,
  CASE WHEN p > 0 AND n > 0 THEN (rp - p * (p + 1) / 2.0) / (p * n) END AS auc FROM t
