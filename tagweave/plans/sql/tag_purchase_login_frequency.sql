WITH v AS (SELECT site_global_session,
             CASE WHEN regexp_full_match(trim(global_user_id), '[+-]?[0-9]{1,18}') THEN TRY_CAST(trim(global_user_id) AS BIGINT) END AS user_id,
             COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}') THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM web_logs),
logins AS (SELECT user_id, count(DISTINCT site_global_session) AS n FROM v
           WHERE ts >= TIMESTAMP '2019-08-25 00:00:00' AND ts < TIMESTAMP '2019-09-01 00:00:00' GROUP BY 1),
paid AS (SELECT member_id AS user_id, count(*) AS n FROM shop_orders
         WHERE pay_time >= epoch(TIMESTAMP '2019-08-02 00:00:00') AND pay_time < epoch(TIMESTAMP '2019-09-01 00:00:00') GROUP BY 1),
m AS (SELECT row_number() OVER () AS k, id AS user_id FROM members),
e AS (SELECT m.k, m.user_id, 50 AS parent_id, coalesce(p.n, 0) AS events FROM m LEFT JOIN paid p USING (user_id)
      UNION ALL SELECT m.k, m.user_id, 51, coalesce(l.n, 0) FROM m LEFT JOIN logins l USING (user_id)),
r AS (SELECT id AS tag_id, pid AS parent_id, ord, trim(rule) AS rule, regexp_extract_all(rule, '[0-9]+') AS x
      FROM tag_catalog_next WHERE pid IN (50, 51) AND level = 5 AND state <> -1 AND rule IS NOT NULL)
SELECT e.user_id, e.parent_id, e.events, r.tag_id FROM e LEFT JOIN r ON r.parent_id = e.parent_id AND CASE
  WHEN r.rule LIKE '>%' THEN e.events > CAST(x[1] AS BIGINT) WHEN len(x) = 1 THEN e.events = CAST(x[1] AS BIGINT)
  ELSE e.events BETWEEN CAST(x[1] AS BIGINT) AND CAST(x[2] AS BIGINT) END
QUALIFY row_number() OVER (PARTITION BY e.k, e.parent_id ORDER BY r.ord, r.tag_id) = 1
