SELECT count(*) FILTER (WHERE finish_time IS NOT NULL AND payment_code = 'alipay') AS n FROM shop_orders
