WITH p AS (SELECT row_key, tag_ids, CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]{1,18}')
                     THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id FROM user_tags),
pairs AS (SELECT DISTINCT p.user_id, TRY_CAST(trim(x) AS BIGINT) AS tag_id
          FROM p, unnest(string_split(coalesce(p.tag_ids, ''), ',')) AS u(x)
          WHERE p.user_id IS NOT NULL AND regexp_full_match(trim(x), '[0-9]{1,18}')),
users AS (SELECT DISTINCT user_id FROM p WHERE user_id IS NOT NULL),
placed AS (SELECT q.user_id, v.pid, q.tag_id FROM pairs q JOIN tag_catalog v ON v.id = q.tag_id AND v.level = 5
  JOIN tag_catalog t ON t.id = v.pid AND t.level = 4)
SELECT user_id,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 10) AS t_10,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 11) AS t_11,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 12) AS t_12,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 13) AS t_13,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 14) AS t_14,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 15) AS t_15,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 16) AS t_16,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 17) AS t_17,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 18) AS t_18,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 19) AS t_19,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 20) AS t_20,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 21) AS t_21,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 22) AS t_22,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 23) AS t_23,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 24) AS t_24,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 25) AS t_25,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 26) AS t_26,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 28) AS t_28,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 30) AS t_30,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 31) AS t_31,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 32) AS t_32,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 33) AS t_33,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 34) AS t_34,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 35) AS t_35,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 36) AS t_36,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 40) AS t_40,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 41) AS t_41,
  string_agg(CAST(tag_id AS VARCHAR), ',' ORDER BY tag_id) FILTER (WHERE pid = 42) AS t_42
FROM placed GROUP BY user_id
