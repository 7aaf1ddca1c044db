WITH v AS (SELECT DISTINCT id, global_user_id, log_time, site_global_session, user_agent, loc_url
           FROM web_logs),
t AS (SELECT *, CASE WHEN regexp_full_match(trim(global_user_id), '[+-]?[0-9]{1,18}')
                  THEN TRY_CAST(trim(global_user_id) AS BIGINT) END AS user_id,
             COALESCE(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y-%m-%dT%H:%M:%S'),
             CASE WHEN regexp_full_match(log_time, '[0-9]{1,12}')
                  THEN make_timestamp(CAST(log_time AS BIGINT) * 1000000) END) AS ts FROM v),
mv AS (SELECT * FROM t WHERE user_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT user_id, DATE '2019-09-01' - CAST(max(ts) AS DATE) AS days FROM mv GROUP BY user_id),
r AS (SELECT tag_id, ord, CAST(regexp_extract(rule, '^([0-9]+)day$', 1) AS INTEGER) AS n FROM (SELECT id AS tag_id, rule, ord FROM tag_catalog WHERE pid = 30 AND level = 5 AND state <> -1)
      WHERE regexp_full_match(rule, '[0-9]+day'))
SELECT d.user_id, r.tag_id FROM d JOIN r ON d.days <= r.n
QUALIFY row_number() OVER (PARTITION BY d.user_id ORDER BY r.n, r.ord) = 1
