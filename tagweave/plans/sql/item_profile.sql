WITH p AS (SELECT tag_ids, CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]{1,18}')
                     THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id FROM user_tags),
pairs AS (SELECT DISTINCT p.user_id, TRY_CAST(trim(x) AS BIGINT) AS tag_id
          FROM p, unnest(string_split(coalesce(p.tag_ids, ''), ',')) AS u(x)
          WHERE p.user_id IS NOT NULL AND regexp_full_match(trim(x), '[0-9]{1,18}')),
users AS (SELECT DISTINCT user_id FROM p WHERE user_id IS NOT NULL),
bought AS (SELECT DISTINCT o.order_sn, o.member_id AS user_id, g.product_id
             FROM order_goods g JOIN shop_orders o ON g.c_order_sn = o.order_sn WHERE o.order_status <> 200),
buyers AS (SELECT DISTINCT product_id, user_id FROM bought JOIN users USING (user_id) WHERE product_id IS NOT NULL),
sizes AS (SELECT product_id, count(*) AS buyers FROM buyers GROUP BY 1),
usual AS (SELECT tag_id, count(*) / (SELECT count(*) FROM users) AS share FROM pairs GROUP BY 1),
held AS (SELECT product_id, tag_id, count(*) AS holders FROM buyers JOIN pairs USING (user_id) GROUP BY 1, 2)
SELECT product_id, tag_id, holders, buyers, holders / buyers / share AS lift
FROM held JOIN sizes USING (product_id) JOIN usual USING (tag_id)
