WITH v AS (SELECT DISTINCT id, global_user_id, log_time, site_global_session, user_agent, loc_url
           FROM web_logs),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(global_user_id), '[+-]?[0-9]{1,18}')
                  THEN TRY_CAST(trim(global_user_id) AS BIGINT) END AS user_id,
             COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM v),
mv AS (SELECT * FROM t WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, count(DISTINCT site_global_session) AS visits FROM mv
      WHERE ts >= TIMESTAMP '2019-08-02 00:00:00' AND ts < TIMESTAMP '2019-09-01 00:00:00' GROUP BY user_id),
x AS (SELECT m.id AS user_id, coalesce(c.visits, 0) AS visits FROM members m LEFT JOIN c ON c.user_id = m.id),
tt AS (SELECT x.user_id, r.tag_id FROM x JOIN (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 34 AND level = 5 AND state <> -1) r ON CASE WHEN r.rule LIKE '>=%' THEN x.visits >= CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '<=%' THEN x.visits <= CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '>%' THEN x.visits > CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN r.rule LIKE '<%' THEN x.visits < CAST(regexp_extract(r.rule, '([0-9.]+)', 1) AS DOUBLE)
     WHEN regexp_full_match(r.rule, '[0-9.]+') THEN x.visits = CAST(r.rule AS DOUBLE)
     ELSE x.visits BETWEEN CAST(regexp_extract(r.rule, '^([0-9.]+)', 1) AS DOUBLE)
                  AND CAST(regexp_extract(r.rule, '[-~]([0-9.]+)[a-z]*$', 1) AS DOUBLE) END
      QUALIFY row_number() OVER (PARTITION BY x.user_id ORDER BY r.ord, r.tag_id) = 1)
SELECT x.user_id, CAST(x.visits AS BIGINT) AS visits, tt.tag_id FROM x LEFT JOIN tt USING (user_id)
