WITH f AS (SELECT member_id AS user_id,
    DATE '2019-09-01' - (DATE '1970-01-01' + CAST(floor(max(finish_time) / 86400) AS INTEGER)) AS r,
    count(DISTINCT order_sn) AS f, CAST(sum(order_amount) AS DECIMAL(18, 2)) AS m
  FROM shop_orders WHERE finish_time IS NOT NULL AND order_status <> 200 GROUP BY member_id)
SELECT user_id, CAST(r AS INTEGER) AS r, f, m FROM f
