WITH p AS (SELECT row_key, tag_ids, CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]{1,18}')
                     THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id FROM user_tags),
pairs AS (SELECT DISTINCT p.user_id, TRY_CAST(trim(x) AS BIGINT) AS tag_id
          FROM p, unnest(string_split(coalesce(p.tag_ids, ''), ',')) AS u(x)
          WHERE p.user_id IS NOT NULL AND regexp_full_match(trim(x), '[0-9]{1,18}')),
users AS (SELECT DISTINCT user_id FROM p WHERE user_id IS NOT NULL),
g AS (SELECT m.id AS user_id, r.id AS tag_id FROM members m JOIN tag_catalog r
        ON r.pid = 10 AND r.level = 5 AND r.state <> -1 AND CAST(m.gender AS VARCHAR) = r.rule
      QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.id) = 1),
d AS (SELECT member_id AS user_id, DATE '2019-09-01' - (DATE '1970-01-01' + CAST(floor(max(finish_time) / 86400) AS INTEGER)) AS days
      FROM shop_orders WHERE order_status <> 200 AND finish_time IS NOT NULL GROUP BY member_id),
b AS (SELECT d.user_id, r.id AS tag_id FROM d JOIN tag_catalog r ON r.pid = 20 AND r.level = 5 AND r.state <> -1
        AND d.days BETWEEN CAST(split_part(r.rule, '-', 1) AS INTEGER) AND CAST(split_part(r.rule, '-', 2) AS INTEGER)
      QUALIFY row_number() OVER (PARTITION BY d.user_id ORDER BY r.ord, r.id) = 1),
kept AS (SELECT q.user_id, q.tag_id FROM pairs q LEFT JOIN tag_catalog c ON c.id = q.tag_id
         WHERE c.pid IS NULL OR c.pid NOT IN (10, 20)),
allr AS (SELECT * FROM kept UNION SELECT * FROM g UNION SELECT * FROM b)
SELECT user_id, list(DISTINCT tag_id ORDER BY tag_id) AS tag_ids FROM allr GROUP BY user_id
