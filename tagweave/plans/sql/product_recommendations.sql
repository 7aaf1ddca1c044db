WITH bought AS (SELECT DISTINCT o.order_sn, o.member_id AS user_id, g.product_id
             FROM order_goods g JOIN shop_orders o ON g.c_order_sn = o.order_sn WHERE o.order_status <> 200),
baskets AS (SELECT DISTINCT order_sn, product_id FROM bought WHERE product_id IS NOT NULL),
times AS (SELECT a.product_id, b.product_id AS companion, count(*) AS n FROM baskets a JOIN baskets b USING (order_sn)
          WHERE a.product_id <> b.product_id GROUP BY 1, 2),
close AS (SELECT * FROM times QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, companion) <= 10),
owned AS (SELECT DISTINCT user_id, product_id FROM bought WHERE user_id IS NOT NULL),
scored AS (SELECT o.user_id, c.companion AS product_id, sum(c.n) AS score FROM owned o JOIN close c USING (product_id)
           WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.user_id = o.user_id AND x.product_id = c.companion) GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank, product_id,
       CAST(score AS BIGINT) AS score
FROM scored QUALIFY rank <= 10
