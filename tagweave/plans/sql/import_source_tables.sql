SELECT 'members' AS "table", count(*) AS rows FROM members
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_goods', count(*) FROM order_goods
UNION ALL SELECT 'web_logs', count(*) FROM web_logs
