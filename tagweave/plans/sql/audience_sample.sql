WITH p AS (SELECT row_key, tag_ids, CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]{1,18}')
                     THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id FROM user_tags),
pairs AS (SELECT DISTINCT p.user_id, TRY_CAST(trim(x) AS BIGINT) AS tag_id
          FROM p, unnest(string_split(coalesce(p.tag_ids, ''), ',')) AS u(x)
          WHERE p.user_id IS NOT NULL AND regexp_full_match(trim(x), '[0-9]{1,18}')),
users AS (SELECT DISTINCT user_id FROM p WHERE user_id IS NOT NULL),
h AS (SELECT q.tag_id, q.user_id FROM pairs q JOIN tag_catalog c ON c.id = q.tag_id AND c.level = 5
      QUALIFY row_number() OVER (PARTITION BY q.tag_id ORDER BY q.user_id) <= 5)
SELECT h.tag_id, h.user_id, CASE WHEN m.username IS NULL THEN '' ELSE substr(m.username, 1, 1) || '**' END AS name, CASE WHEN m.mobile IS NULL THEN '' WHEN length(m.mobile) <= 6 THEN m.mobile
     ELSE substr(m.mobile, 1, 3) || repeat('*', length(m.mobile) - 6) || substr(m.mobile, length(m.mobile) - 2) END AS phone
FROM h LEFT JOIN members m ON m.id = h.user_id
