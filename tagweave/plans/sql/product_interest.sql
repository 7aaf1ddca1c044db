WITH v AS (SELECT DISTINCT id, trim(global_user_id) AS u,
             CASE WHEN contains(lower(loc_url), '/product/')
                  THEN regexp_extract(substr(lower(loc_url), instr(lower(loc_url), '/product/') + 9), '^([0-9]+)\.html', 1) END AS p
           FROM web_logs),
seen AS (SELECT TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(p AS BIGINT) AS product_id, count(*) AS views
         FROM v WHERE regexp_full_match(u, '[+-]?[0-9]{1,18}') AND p <> '' GROUP BY 1, 2),
bought AS (SELECT o.member_id AS user_id, g.product_id, count(DISTINCT o.order_sn) AS orders
           FROM order_goods g JOIN shop_orders o ON g.c_order_sn = o.order_sn WHERE o.order_status <> 200 GROUP BY 1, 2)
SELECT user_id, product_id, coalesce(views, 0) AS views, coalesce(orders, 0) AS orders
FROM seen FULL JOIN bought USING (user_id, product_id)
