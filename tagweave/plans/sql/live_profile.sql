WITH v AS (SELECT DISTINCT id, site_global_session AS session, loc_url,
             CASE WHEN regexp_full_match(trim(global_user_id), '[+-]?[0-9]{1,18}') THEN TRY_CAST(trim(global_user_id) AS BIGINT) END AS user_id,
             COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}') THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM web_logs),
mv AS (SELECT * FROM v WHERE user_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT tag_ids, CASE WHEN regexp_full_match(trim(user_id), '[+-]?[0-9]{1,18}')
                     THEN TRY_CAST(trim(user_id) AS BIGINT) END AS user_id FROM user_tags),
pairs AS (SELECT DISTINCT p.user_id, TRY_CAST(trim(x) AS BIGINT) AS tag_id
          FROM p, unnest(string_split(coalesce(p.tag_ids, ''), ',')) AS u(x)
          WHERE p.user_id IS NOT NULL AND regexp_full_match(trim(x), '[0-9]{1,18}')),
r AS (SELECT id AS tag_id, pid, rule, ord FROM tag_catalog WHERE pid IN (30, 34, 35) AND level = 5 AND state <> -1 AND rule IS NOT NULL),
latest AS (SELECT user_id, DATE '2019-09-01' - CAST(max(ts) AS DATE) AS days FROM mv GROUP BY 1),
a AS (SELECT l.user_id, r.tag_id FROM latest l JOIN r ON r.pid = 30 AND l.days <= TRY_CAST(regexp_extract(r.rule, '^([0-9]+)day$', 1) AS INTEGER)
      QUALIFY row_number() OVER (PARTITION BY l.user_id ORDER BY TRY_CAST(regexp_extract(r.rule, '^([0-9]+)day$', 1) AS INTEGER), r.ord) = 1),
c AS (SELECT user_id, count(DISTINCT session) AS visits FROM mv
      WHERE ts >= TIMESTAMP '2019-08-02 00:00:00' AND ts < TIMESTAMP '2019-09-01 00:00:00' GROUP BY 1),
x AS (SELECT DISTINCT m.id AS user_id, coalesce(c.visits, 0) AS visits FROM members m LEFT JOIN c ON c.user_id = m.id),
b AS (SELECT x.user_id, r.tag_id FROM x JOIN r ON r.pid = 34 AND CASE WHEN r.rule LIKE '>=%' THEN x.visits >= CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '<=%' THEN x.visits <= CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '>%' THEN x.visits > CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '<%' THEN x.visits < CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN regexp_full_match(r.rule, '[0-9.]+') THEN x.visits = CAST(r.rule AS DOUBLE)
     ELSE x.visits BETWEEN CAST(regexp_extract(r.rule, '^([0-9.]+)', 1) AS DOUBLE)
                  AND CAST(regexp_extract(r.rule, '[-~]([0-9.]+)[a-z]*$', 1) AS DOUBLE) END
      QUALIFY row_number() OVER (PARTITION BY x.user_id ORDER BY r.ord, r.tag_id) = 1),
s AS (SELECT DISTINCT mv.user_id, r.tag_id FROM mv JOIN r ON r.pid = 35 AND contains(lower(mv.loc_url), lower(r.rule))),
kept AS (SELECT q.user_id, q.tag_id FROM pairs q LEFT JOIN tag_catalog c ON c.id = q.tag_id
         WHERE c.pid IS NULL OR c.pid NOT IN (30, 34, 35))
SELECT user_id, list(DISTINCT tag_id ORDER BY tag_id) AS tag_ids
FROM (FROM kept UNION FROM a UNION FROM b UNION FROM s) GROUP BY user_id
