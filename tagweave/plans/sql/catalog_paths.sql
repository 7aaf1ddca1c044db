WITH RECURSIVE up(id, anc, depth, ids, names) AS (
  SELECT c.id, p.id, 1, [p.id], [p.name] FROM tag_catalog c JOIN tag_catalog p ON p.id = c.pid
  UNION ALL
  SELECT up.id, g.id, up.depth + 1, list_prepend(g.id, up.ids), list_prepend(g.name, up.names)
  FROM up JOIN tag_catalog a ON a.id = up.anc JOIN tag_catalog g ON g.id = a.pid WHERE up.depth < 10),
best AS (SELECT id, ids, names FROM up QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC) = 1),
paths AS (SELECT c.id, coalesce(b.ids, []) AS ancestors, coalesce(array_to_string(b.names, ' --- '), '') AS path
          FROM tag_catalog c LEFT JOIN best b USING (id))
SELECT id, CAST(ancestors AS BIGINT[]) AS ancestors, path FROM paths
