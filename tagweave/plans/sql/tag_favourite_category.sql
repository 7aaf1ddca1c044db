WITH c AS (SELECT member_id, cate_id, count(*) AS n FROM (SELECT g.*, o.member_id FROM order_goods g JOIN shop_orders o ON g.c_order_sn = o.order_sn) GROUP BY 1, 2)
SELECT member_id AS user_id, cate_id, n AS lines FROM c
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY n DESC, cate_id) = 1
