WITH s AS (SELECT member_id AS user_id, count(*) AS n,
    count(*) FILTER (WHERE coupon_code_value > 0) AS k,
    CAST(sum(coupon_code_value) AS DOUBLE) AS d, CAST(sum(order_amount + coupon_code_value) AS DOUBLE) AS r
  FROM shop_orders WHERE coupon_code_value IS NOT NULL GROUP BY member_id),
x AS (SELECT user_id, k / n AS dor,
    CASE WHEN k = 0 THEN 0.0 ELSE (d / k) / (r / n) END AS odr,
    CASE WHEN k = 0 THEN 0.0 ELSE d / r END AS dara FROM s)
SELECT user_id, dor, odr, dara, dor + odr + dara AS psm FROM x
