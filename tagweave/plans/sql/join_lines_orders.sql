SELECT g.id AS line_id, o.member_id, g.product_id, g.og_color, g.product_type
FROM order_goods g JOIN shop_orders o ON g.c_order_sn = o.order_sn
