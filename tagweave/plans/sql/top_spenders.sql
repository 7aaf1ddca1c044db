WITH s AS (SELECT member_id AS user_id, CAST(sum(order_amount) AS DECIMAL(18, 2)) AS spend
  FROM shop_orders WHERE finish_time IS NOT NULL GROUP BY member_id)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, user_id) AS INTEGER) AS rank, user_id, spend
FROM s ORDER BY spend DESC, user_id LIMIT 20
