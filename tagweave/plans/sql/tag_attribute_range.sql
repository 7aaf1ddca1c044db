SELECT * FROM (SELECT m.id AS user_id, 18 AS parent_id, r.tag_id
FROM members m JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 18 AND level = 5 AND state <> -1) r ON CASE WHEN r.rule LIKE '>=%' THEN floor(m.height) >= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '<=%' THEN floor(m.height) <= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '>%' THEN floor(m.height) > CAST(substr(r.rule, 2) AS DOUBLE)
     WHEN r.rule LIKE '<%' THEN floor(m.height) < CAST(substr(r.rule, 2) AS DOUBLE)
     ELSE floor(m.height) BETWEEN CAST(regexp_extract(r.rule, '^([0-9.]+)[-~]', 1) AS DOUBLE)
                  AND CAST(regexp_extract(r.rule, '[-~]([0-9.]+)$', 1) AS DOUBLE) END
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.tag_id) = 1)
UNION ALL
SELECT * FROM (SELECT m.id AS user_id, 19 AS parent_id, r.tag_id
FROM members m JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 19 AND level = 5 AND state <> -1) r ON CASE WHEN r.rule LIKE '>=%' THEN floor(m.house_value) >= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '<=%' THEN floor(m.house_value) <= CAST(substr(r.rule, 3) AS DOUBLE)
     WHEN r.rule LIKE '>%' THEN floor(m.house_value) > CAST(substr(r.rule, 2) AS DOUBLE)
     WHEN r.rule LIKE '<%' THEN floor(m.house_value) < CAST(substr(r.rule, 2) AS DOUBLE)
     ELSE floor(m.house_value) BETWEEN CAST(regexp_extract(r.rule, '^([0-9.]+)[-~]', 1) AS DOUBLE)
                  AND CAST(regexp_extract(r.rule, '[-~]([0-9.]+)$', 1) AS DOUBLE) END
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY r.ord, r.tag_id) = 1)
