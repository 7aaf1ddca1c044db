WITH p AS (SELECT row_key, tag_ids, CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]{1,18}')
                     THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id FROM user_tags),
pairs AS (SELECT DISTINCT p.user_id, TRY_CAST(trim(x) AS BIGINT) AS tag_id
          FROM p, unnest(string_split(coalesce(p.tag_ids, ''), ',')) AS u(x)
          WHERE p.user_id IS NOT NULL AND regexp_full_match(trim(x), '[0-9]{1,18}')),
users AS (SELECT DISTINCT user_id FROM p WHERE user_id IS NOT NULL),
tot AS (SELECT count(*) AS total FROM users)
SELECT c.id AS tag_id, count(q.user_id) AS users,
  CASE WHEN (SELECT total FROM tot) = 0 THEN 0.0 ELSE count(q.user_id) / (SELECT total FROM tot) END AS share
FROM tag_catalog c LEFT JOIN pairs q ON q.tag_id = c.id
WHERE c.level = 5 AND c.state <> -1 GROUP BY c.id
