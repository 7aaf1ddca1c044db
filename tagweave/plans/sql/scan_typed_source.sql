SELECT member_id, finish_time FROM shop_orders WHERE order_status <> 200
