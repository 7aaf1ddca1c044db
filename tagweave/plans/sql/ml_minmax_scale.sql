WITH f AS (SELECT member_id AS user_id,
    CAST(DATE '2019-09-01' - (DATE '1970-01-01' + CAST(floor(max(finish_time) / 86400) AS INTEGER)) AS DOUBLE) AS r,
    CAST(count(DISTINCT order_sn) AS DOUBLE) AS f, CAST(sum(order_amount) AS DOUBLE) AS m
  FROM shop_orders WHERE finish_time IS NOT NULL AND order_status <> 200 GROUP BY member_id),
b AS (SELECT min(r) AS r0, max(r) AS r1, min(f) AS f0, max(f) AS f1, min(m) AS m0, max(m) AS m1 FROM f)
SELECT user_id,
  CASE WHEN r1 = r0 THEN 0.5 ELSE (r - r0) / (r1 - r0) END AS r_s,
  CASE WHEN f1 = f0 THEN 0.5 ELSE (f - f0) / (f1 - f0) END AS f_s,
  CASE WHEN m1 = m0 THEN 0.5 ELSE (m - m0) / (m1 - m0) END AS m_s
FROM f, b
