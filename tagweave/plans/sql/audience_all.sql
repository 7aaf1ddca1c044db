WITH p AS (SELECT row_key, tag_ids, CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]{1,18}')
                     THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id FROM user_tags),
pairs AS (SELECT DISTINCT p.user_id, TRY_CAST(trim(x) AS BIGINT) AS tag_id
          FROM p, unnest(string_split(coalesce(p.tag_ids, ''), ',')) AS u(x)
          WHERE p.user_id IS NOT NULL AND regexp_full_match(trim(x), '[0-9]{1,18}')),
users AS (SELECT DISTINCT user_id FROM p WHERE user_id IS NOT NULL)
SELECT user_id FROM pairs WHERE tag_id IN (101, 115) GROUP BY user_id HAVING count(DISTINCT tag_id) = 2
