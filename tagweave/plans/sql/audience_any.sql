WITH RECURSIVE up(id, anc, depth, ids, names) AS (
  SELECT c.id, p.id, 1, [p.id], [p.name] FROM tag_catalog c JOIN tag_catalog p ON p.id = c.pid
  UNION ALL
  SELECT up.id, g.id, up.depth + 1, list_prepend(g.id, up.ids), list_prepend(g.name, up.names)
  FROM up JOIN tag_catalog a ON a.id = up.anc JOIN tag_catalog g ON g.id = a.pid WHERE up.depth < 10),
best AS (SELECT id, ids, names FROM up QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC) = 1),
paths AS (SELECT c.id, coalesce(b.ids, []) AS ancestors, coalesce(array_to_string(b.names, ' --- '), '') AS path
          FROM tag_catalog c LEFT JOIN best b USING (id)),
targets AS (SELECT DISTINCT c.id AS tag_id FROM tag_catalog c JOIN paths p USING (id),
            unnest(list_append(p.ancestors, c.id)) AS u(n) WHERE c.level = 5 AND n IN (21, 120)), p AS (SELECT row_key, tag_ids, CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]{1,18}')
                     THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id FROM user_tags),
pairs AS (SELECT DISTINCT p.user_id, TRY_CAST(trim(x) AS BIGINT) AS tag_id
          FROM p, unnest(string_split(coalesce(p.tag_ids, ''), ',')) AS u(x)
          WHERE p.user_id IS NOT NULL AND regexp_full_match(trim(x), '[0-9]{1,18}')),
users AS (SELECT DISTINCT user_id FROM p WHERE user_id IS NOT NULL)
SELECT DISTINCT user_id FROM pairs WHERE tag_id IN (SELECT tag_id FROM targets)
