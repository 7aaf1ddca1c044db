WITH d AS (
  SELECT member_id AS user_id, DATE '2019-09-01' - (DATE '1970-01-01' + CAST(floor(max(finish_time) / 86400) AS INTEGER)) AS days
  FROM shop_orders WHERE order_status <> 200 AND finish_time IS NOT NULL GROUP BY member_id),
t AS (SELECT d.user_id, r.tag_id FROM d JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 20 AND level = 5 AND state <> -1) r ON CASE WHEN r.rule LIKE '>=%' THEN d.days >= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '<=%' THEN d.days <= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '>%' THEN d.days > CAST(substr(r.rule, 2) AS DOUBLE)
     WHEN r.rule LIKE '<%' THEN d.days < CAST(substr(r.rule, 2) AS DOUBLE)
     ELSE d.days BETWEEN CAST(regexp_extract(r.rule, '^([0-9.]+)[-~]', 1) AS DOUBLE)
                  AND CAST(regexp_extract(r.rule, '[-~]([0-9.]+)$', 1) AS DOUBLE) END
      QUALIFY row_number() OVER (PARTITION BY d.user_id ORDER BY r.ord, r.tag_id) = 1)
SELECT c.id AS tag_id, c.name, CAST(count(DISTINCT t.user_id) AS BIGINT) AS members
FROM tag_catalog c LEFT JOIN t ON t.tag_id = c.id
WHERE c.pid = 20 AND c.level = 5 AND c.state <> -1
GROUP BY c.id, c.name
