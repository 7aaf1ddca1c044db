WITH o AS (SELECT o.id, o.member_id, r.tag_id FROM shop_orders o JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 21 AND level = 5 AND state <> -1) r
           ON o.payment_code = r.rule
           QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY r.ord, r.tag_id) = 1)
SELECT member_id AS user_id, arg_min(tag_id, id) AS tag_id, count(*) AS cnt FROM o GROUP BY member_id
