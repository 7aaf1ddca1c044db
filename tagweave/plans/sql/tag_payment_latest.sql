WITH w AS (SELECT member_id, payment_code FROM shop_orders WHERE pay_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY pay_time DESC, id DESC) = 1)
SELECT w.member_id AS user_id, r.tag_id FROM w JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 22 AND level = 5 AND state <> -1) r ON w.payment_code = r.rule
QUALIFY row_number() OVER (PARTITION BY w.member_id ORDER BY r.ord, r.tag_id) = 1
