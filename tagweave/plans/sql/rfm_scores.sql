WITH f AS (SELECT member_id AS user_id,
    DATE '2019-09-01' - (DATE '1970-01-01' + CAST(floor(max(finish_time) / 86400) AS INTEGER)) AS r,
    count(DISTINCT order_sn) AS f, CAST(sum(order_amount) AS DECIMAL(18, 2)) AS m
  FROM shop_orders WHERE finish_time IS NOT NULL AND order_status <> 200 GROUP BY member_id)
SELECT user_id,
  CASE WHEN r <= 3 THEN 5 WHEN r <= 6 THEN 4 WHEN r <= 9 THEN 3 WHEN r <= 15 THEN 2 ELSE 1 END AS r_score,
  CASE WHEN f >= 200 THEN 5 WHEN f >= 150 THEN 4 WHEN f >= 100 THEN 3 WHEN f >= 50 THEN 2 ELSE 1 END AS f_score,
  CASE WHEN m >= 200000 THEN 5 WHEN m >= 100000 THEN 4 WHEN m >= 50000 THEN 3 WHEN m >= 10000 THEN 2 ELSE 1 END AS m_score
FROM f
