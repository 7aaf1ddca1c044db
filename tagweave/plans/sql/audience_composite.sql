WITH p AS (SELECT row_key, tag_ids, CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]{1,18}')
                     THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id FROM user_tags),
pairs AS (SELECT DISTINCT p.user_id, TRY_CAST(trim(x) AS BIGINT) AS tag_id
          FROM p, unnest(string_split(coalesce(p.tag_ids, ''), ',')) AS u(x)
          WHERE p.user_id IS NOT NULL AND regexp_full_match(trim(x), '[0-9]{1,18}')),
users AS (SELECT DISTINCT user_id FROM p WHERE user_id IS NOT NULL),
mm AS (SELECT m.merge_tag_id AS composite_id, m.basic_tag_id AS tag_id,
         coalesce(sum(CASE WHEN lower(trim(m.conditions)) = 'or' THEN 0 ELSE 1 END)
           OVER (PARTITION BY m.merge_tag_id ORDER BY m.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS clause
       FROM merge_members m JOIN merge_tags t ON t.id = m.merge_tag_id AND t.state <> -1),
n AS (SELECT composite_id, count(DISTINCT clause) AS clauses FROM mm GROUP BY 1),
met AS (SELECT q.user_id, mm.composite_id, count(DISTINCT mm.clause) AS k FROM pairs q JOIN mm USING (tag_id) GROUP BY 1, 2)
SELECT met.user_id, met.composite_id FROM met JOIN n USING (composite_id) WHERE met.k = n.clauses
